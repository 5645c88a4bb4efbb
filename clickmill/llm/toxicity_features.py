"""Compute dense toxicity features for batches of texts on the executors."""

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.words import (
    TokenizedTexts,
    distinct,
    split_words,
    texts_to_bytes,
    slice_text_batches,
)

# Common abusive English words by category. Other languages and slang come from the learned lexicon.
LEXICONS = {
    "insults": """
        idiot idiots moron morons stupid dumb imbecile cretin fool loser losers jerk clown scum
        pathetic worthless useless disgusting ugly freak trash garbage filth vermin
    """.split(),
    "profanity": "fuck fucking shit bullshit crap damn ass asshole bitch bastard piss".split(),
    "threats": "kill murder die stab shoot strangle punch destroy hate".split(),
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're du dich dir dein deine tu toi ton vous votre tú usted vosotros
""".split()
# Character substitutions used in obfuscated words.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamations": "!",
    "questions": "?",
}

# Besides whole words, the learned lexicon contains stems of these lengths, to cover inflections.
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum weight for a learned term to be counted in each tier.
WEIGHT_TIERS = (0.3, 0.5, 0.7, 0.85)
TOP_K_WORDS = 3
NEARBY_WORDS = 5

TERM_COUNTS_SCHEMA = "term string, toxic long, clean long"

_TRIM_CHARS = string.punctuation.replace("@", "") + "«»“”‘’„¡¿…"
_OBFUSCATION_PATTERN = (
    r"\pL[0-9@$!*]+\pL|^[013457@]\pL{3}|\pL{3}[013457]$|(?:\pL[-._]){3}"
)


def term_weight(toxic, clean, base_rate: float):
    """Return a term's weight: 0 at the base rate, approaching 1 for a frequent toxic-only term."""
    return (toxic - base_rate * (toxic + clean)) / (
        (1 - base_rate) * (toxic + clean + 3)
    )


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document counts per slice of ``text`` and ``label``."""
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        labels = batch["label"].to_numpy()
        text_indices = np.repeat(np.arange(len(batch)), words.counts)
        for word_forms in _generate_terms(_normalise_words(words.vocabulary)):
            terms = word_forms.dictionary_encode()
            text_term_pairs = distinct(
                text_indices << 32 | terms.indices.to_numpy()[words.codes]
            )
            term_indices = text_term_pairs & 0xFFFFFFFF
            toxic_counts = np.bincount(
                term_indices, labels[text_term_pairs >> 32]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "term": terms.dictionary.cast(pa.string()),
                    "toxic": toxic_counts,
                    "clean": np.bincount(term_indices) - toxic_counts,
                }
            )


def extract_text_features(
    texts: pa.Array,
    lexicon: pa.Table,
    base_rate: float,
    labels: np.ndarray | None = None,
) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to one value per text, computed over the full text.

    Pass ``labels`` for texts that the ``lexicon`` was learned from. Each text's own contribution is
    then subtracted from the counts (leave-one-out), so it is treated like unseen data.
    """
    words = split_words(texts)
    normalised = _normalise_words(words.vocabulary)
    num_words = np.maximum(words.counts, 1)
    is_obfuscated = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
    replacements = pa.array(
        map(_deobfuscate, normalised.filter(is_obfuscated).to_pylist()), normalised.type
    )
    deobfuscated = pc.replace_with_mask(normalised, is_obfuscated, replacements)
    is_obfuscated = np.asarray(is_obfuscated)

    builtin_masks = [_is_in(deobfuscated, entries) for entries in LEXICONS.values()]
    in_builtin_lexicon = np.logical_or.reduce(builtin_masks)
    learned_hits, weights = _find_lexicon_hits(
        words, normalised, lexicon, base_rate, labels
    )
    offensive_hits = np.union1d(
        words.places_of(in_builtin_lexicon), learned_hits[weights >= WEIGHT_TIERS[1]]
    )
    second_person_hits = words.places_of(_is_in(normalised, SECOND_PERSON))
    distances = _distances_to_nearest(words, offensive_hits, second_person_hits)

    hits = {
        category: words.places_of(mask)
        for category, mask in zip(LEXICONS, builtin_masks)
    }
    hits |= {f"learned_{tier}": learned_hits[weights >= tier] for tier in WEIGHT_TIERS}
    hits |= {
        "offensive": offensive_hits,
        "addressed": offensive_hits[distances <= NEARBY_WORDS],
        "disguised_listed": words.places_of(is_obfuscated & in_builtin_lexicon),
    }
    counts = {name: words.count_per_text(positions) for name, positions in hits.items()}
    uppercase_hits = words.places_of(np.asarray(pc.utf8_is_upper(words.vocabulary)))
    top_weights = _top_k_per_text(words, learned_hits, weights, TOP_K_WORDS)
    return {
        **counts,
        **{f"{name}_density": count / num_words for name, count in counts.items()},
        **{f"strongest_{rank}": weight for rank, weight in enumerate(top_weights)},
        "nearness": _top_k_per_text(words, offensive_hits, 1 / (1 + distances), 1)[0],
        "second_person": words.count_per_text(second_person_hits) / num_words,
        "shouted": words.count_per_text(uppercase_hits) / num_words,
        "disguised": words.count_per_text(words.places_of(is_obfuscated)) / num_words,
        **dict(_character_rates(texts)),
        "log_words": np.log(num_words),
    }


def _normalise_words(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(vocabulary, _TRIM_CHARS))


def _generate_terms(normalised: pa.Array) -> Iterator[pa.Array]:
    """Yield whole words, then their stems. A length suffix prevents collisions between the forms."""
    yield normalised
    for length in STEM_LENGTHS:
        yield pc.utf8_replace_slice(normalised, length, 2**31 - 1, f" {length}")


def _deobfuscate(word: str) -> str:
    return re.sub(r"[-._*]", "", word.translate(LEETSPEAK_TABLE))


def _is_in(vocabulary: pa.Array, entries: list[str]) -> np.ndarray:
    return np.asarray(pc.is_in(vocabulary, pa.array(entries, vocabulary.type)))


def _find_lexicon_hits(
    words: TokenizedTexts,
    normalised: pa.Array,
    lexicon: pa.Table,
    base_rate: float,
    labels: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of words matching a learned term, and each one's highest term weight."""
    lexicon_terms = lexicon["term"].cast(normalised.type)
    term_indices = np.array(
        [
            pc.index_in(terms, lexicon_terms).fill_null(-1)
            for terms in _generate_terms(normalised)
        ],
        int,
    )
    positions = words.places_of((term_indices >= 0).any(axis=0))
    term_indices = term_indices[:, words.codes[positions]]
    toxic, clean = (
        lexicon[name].to_numpy()[term_indices] for name in ("toxic", "clean")
    )
    if labels is not None:
        hit_labels = labels[words.text_of(positions)]
        toxic = toxic - hit_labels
        clean = clean - (1 - hit_labels)
    return positions, np.where(
        term_indices >= 0, term_weight(toxic, clean, base_rate), 0
    ).max(axis=0)


def _distances_to_nearest(
    words: TokenizedTexts, positions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in its text, or inf if none."""
    padded_targets = np.concatenate([[-1], targets, [len(words.codes)]])
    next_indices = np.searchsorted(padded_targets, positions)
    text_indices = words.text_of(positions)
    neighbours = np.stack(
        [padded_targets[next_indices - 1], padded_targets[next_indices]]
    )
    in_same_text = (neighbours >= words.starts[text_indices]) & (
        neighbours < words.starts[text_indices + 1]
    )
    return np.where(in_same_text, np.abs(neighbours - positions), np.inf).min(axis=0)


def _top_k_per_text(
    words: TokenizedTexts, positions: np.ndarray, values: np.ndarray, k: int
) -> np.ndarray:
    """Return each text's ``k`` largest values at the given positions, padded with zeros."""
    text_indices = words.text_of(positions)
    rank = np.arange(len(positions)) - np.searchsorted(text_indices, text_indices)
    top_k = np.zeros((k, len(words.counts)))
    in_top_k = rank < k
    top_k[rank[in_top_k], text_indices[in_top_k]] = values[
        np.lexsort((-values, text_indices))
    ][in_top_k]
    return top_k


def _character_rates(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    data, offsets = texts_to_bytes(texts)
    raw = data.tobytes()
    for name, characters in CHARACTER_CLASSES.items():
        mask = raw.translate(bytes(chr(byte) in characters for byte in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        yield name, np.diff(np.searchsorted(positions, offsets)) / np.maximum(
            np.diff(offsets), 1
        )
