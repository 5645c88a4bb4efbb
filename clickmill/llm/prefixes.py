"""Generate signatures from token combinations, such that any two similar sets share one.

This is the partitioned k-wise prefix filter of Wang et al., "Local similarity search for
unstructured text" (SIGMOD 2016). A rare token is a signature by itself. Tokens in the k-th
frequency class are hashed into groups, and any k tokens of one group form a signature, which is
far more selective than any of its individual tokens.

If two sets share no signature so far, they share at most k - 1 tokens of each group, and each
further token of that group counts as a mismatch. The prefix is extended until the number of
mismatches exceeds what the similarity threshold allows.

The number of groups grows with set size, which keeps a set's signature count proportional to its
size. A pair is matched at the size level of its smaller set, so each set generates signatures
for every level that the smaller set could have.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from clickmill.llm.shingles import MIXER, SimilarityRules
from clickmill.llm.words import concat_ranges, find_run_boundaries

POSTINGS_SCHEMA = (
    "signature long, node long, size long, max_partner long, centrality double"
)

_POSTINGS_PER_BATCH = 200_000


def compute_signatures(
    shared_tokens: np.ndarray, class_sizes: list[int], size: int, rules: SimilarityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Compute signatures for a set of ``size`` tokens whose ``shared_tokens`` occur in other sets.

    Also returns, per signature, the maximum size of a similar set that first matches on it.
    """
    min_overlap = rules.least_overlap(size)
    num_unique = size - len(shared_tokens)
    classes = np.repeat(np.arange(1, len(class_sizes) + 1), class_sizes)
    # Limit the group count so the first k - 1 tokens of all groups total under half of any overlap.
    slack_per_group = sum(range(len(rules.class_limits) + 1))
    signatures, mismatches = [], []
    for level in range(min_overlap.bit_length() - 1, size.bit_length()):
        num_groups = (rules.least_overlap(2**level) - 1) // max(1, 2 * slack_per_group)
        arity = classes if num_groups else np.ones_like(classes)
        for keys, prior_mismatches in _prefix_combinations(
            shared_tokens, arity, max(1, num_groups), size - min_overlap - num_unique
        ):
            signatures.append(keys)
            mismatches.append(num_unique + prior_mismatches)

    signatures = np.concatenate(signatures)
    mismatches = np.concatenate(mismatches)
    order = np.lexsort((mismatches, signatures))
    first_idx = order[find_run_boundaries(signatures[order])[:-1]]
    max_overlap = size - mismatches[first_idx]
    return (
        signatures[first_idx],
        max_overlap * (100 + rules.percent) // rules.percent - size,
    )


def _prefix_combinations(
    tokens: np.ndarray, arity: np.ndarray, num_groups: int, max_mismatches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the prefix's combination hashes, each with the mismatch count before its last token."""
    group = arity * num_groups + (tokens >> 32).astype(np.int64) % num_groups
    group_order = np.argsort(group, kind="stable")
    boundaries = find_run_boundaries(group[group_order])
    rank = np.empty(len(tokens), np.int64)
    rank[group_order] = concat_ranges(
        np.zeros(len(boundaries) - 1, np.int64), np.diff(boundaries)
    )
    ends_signature = rank >= arity - 1
    mismatches = np.cumsum(ends_signature) - ends_signature

    # Make each group's tokens contiguous, then extend combinations backwards from their last token.
    tokens, arity, rank, mismatches = (
        values[group_order] for values in (tokens, arity, rank, mismatches)
    )
    last_idx = first_idx = np.flatnonzero(
        ends_signature[group_order] & (mismatches <= max_mismatches)
    )
    keys, current_arity = tokens[last_idx], 1
    while len(last_idx):
        is_complete = arity[last_idx] == current_arity
        yield keys[is_complete], mismatches[last_idx[is_complete]]
        num_choices = np.where(is_complete, 0, rank[first_idx])
        first_idx = concat_ranges(first_idx - num_choices, num_choices)
        keys = np.repeat(keys, num_choices) * MIXER + tokens[first_idx]
        last_idx = np.repeat(last_idx, num_choices)
        current_arity = current_arity + 1


def postings(
    sets: Iterable[pa.RecordBatch], rules: SimilarityRules
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``POSTINGS_SCHEMA`` row for each signature of each set."""
    for batch in sets:
        start, buffer, num_rows = 0, [], 0
        sizes = batch["size"].to_pylist()
        class_sizes = batch["class_sizes"].to_pylist()
        for i, shared_tokens in enumerate(batch["shared"]):
            tokens = shared_tokens.values.to_numpy().view(np.uint64)
            buffer.append(compute_signatures(tokens, class_sizes[i], sizes[i], rules))
            num_rows += len(buffer[-1][0])
            if num_rows >= _POSTINGS_PER_BATCH or i + 1 == len(batch):
                yield _to_postings_batch(batch[start : i + 1], buffer)
                start, buffer, num_rows = i + 1, [], 0


def _to_postings_batch(
    sets: pa.RecordBatch, signatures: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    keys, max_partner_sizes = zip(*signatures)
    set_idx = np.repeat(np.arange(len(sets)), [len(set_keys) for set_keys in keys])
    return pa.record_batch(
        {
            "signature": np.concatenate(keys).view(np.int64),
            "node": sets["node"].take(set_idx),
            "size": sets["size"].take(set_idx),
            "max_partner": np.concatenate(max_partner_sizes),
            "centrality": sets["centrality"].take(set_idx),
        }
    )
