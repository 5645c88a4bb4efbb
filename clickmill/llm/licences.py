"""Find licence notices with a positional index of their rarest words.

Each template is indexed by its anchors: the words with the highest inverse document frequency (IDF)
in the corpus. There is one more anchor than the number of words a match may omit, so every match
contains at least one. Each anchor occurrence gives a candidate start position for the template.
The remaining words are then checked by relative position, and required phrases must match exactly.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.llm.licence_templates import TEMPLATES, LicenceTemplate
from clickmill.llm.words import (
    distinct,
    find_run_boundaries,
    split_words,
    slice_text_batches,
)

SCAN_SCHEMA = (
    "doc_id long, n_words long,"
    " matches array<struct<template: int, label: string, word: long, score: double>>"
)

# Allow one position of slop (distance from a word's expected position) per this many template words.
WORDS_PER_SLIP = 5

# Lowercase A-Z and treat all non-alphanumeric ASCII characters as word separators.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


def compute_word_idf(
    docs: DataFrame, templates: Sequence[LicenceTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the corpus IDF of each template word. Each task emits one partial count per word."""
    vocabulary = _build_vocabulary(templates)

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_freqs = np.zeros(len(vocabulary), np.int64)
        n_docs = 0
        for batch in slice_text_batches(batches):
            occurrences = Occurrences(batch["text"], vocabulary)
            word_doc_pairs = distinct(
                occurrences.word_ids << 32
                | occurrences.words.text_of(occurrences.places)
            )
            partial_freqs += np.bincount(
                word_doc_pairs >> 32, minlength=len(vocabulary)
            )
            n_docs += len(batch)
        yield pa.record_batch(
            {"word": [*vocabulary, None], "texts": np.append(partial_freqs, n_docs)}
        )

    counts = docs.select("text").mapInArrow(count_doc_freqs, "word string, texts long")
    doc_freqs = dict(counts.groupBy("word").sum("texts").collect())
    return {
        word: log((doc_freqs.get(None, 0) + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, total ``n_words`` in ``text``, and ``matches`` by position.

    Each match has a ``template`` (index into ``templates``), a ``label``, a ``word`` (zero-based
    start position of its first phrase) and a ``score`` (IDF-weighted fraction of the template that
    matched). Pass a precomputed ``compute_word_idf`` result as ``idf`` to avoid an extra scan; it
    affects only speed and scores.

    Null text is treated as empty. Null ids are passed through, duplicate rows produce duplicate
    results, and other columns are ignored. Empty input produces empty output.
    """
    vocabulary, idf = _build_vocabulary(templates), idf or compute_word_idf(
        docs, templates
    )
    index = [_index_template(template, vocabulary, idf) for template in templates]
    labels = pa.array([template.label for template in templates])

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            occurrences = Occurrences(batch["text"], vocabulary)
            positions, scores = zip(
                *(postings.matches(occurrences) for postings in index)
            )
            template_ids = np.repeat(
                np.arange(len(index), dtype=np.int32), list(map(len, positions))
            )
            order = np.argsort(np.concatenate(positions), kind="stable")
            positions = np.concatenate(positions)[order]
            starts = occurrences.words.starts
            matches = {
                "template": template_ids[order],
                "label": labels.take(template_ids[order]),
                "word": positions - starts[occurrences.words.text_of(positions)],
                "score": np.concatenate(scores)[order],
            }
            offsets = np.searchsorted(positions, starts).astype(np.int32)
            doc_matches = pa.ListArray.from_arrays(
                offsets, pa.record_batch(matches).to_struct_array()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": occurrences.words.counts,
                    "matches": doc_matches,
                }
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, SCAN_SCHEMA
    )


class Occurrences:
    """Positional index of template words in a batch of texts, sorted by word id, then position."""

    def __init__(self, texts: pa.Array, vocabulary: list[str]):
        self.words = split_words(texts, _NORMALISATION_TABLE)
        template_words = pa.array(vocabulary, self.words.vocabulary.type)
        ids = (
            pc.index_in(self.words.vocabulary, template_words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        positions = self.words.places_of(ids >= 0)
        self._keys = np.sort(ids[self.words.codes[positions]] << 32 | positions)
        self.word_ids, self.places = self._keys >> 32, self._keys & 0xFFFFFFFF

    def of(self, word_id: int) -> np.ndarray:
        """Return the positions at which a word occurs."""
        return self.places[
            slice(*np.searchsorted(self.word_ids, [word_id, word_id + 1]))
        ]

    def near(
        self, word_id: int, text_ids: np.ndarray, positions: np.ndarray, slop: int = 0
    ) -> np.ndarray:
        """Check whether each text contains the word within ``slop`` of the given position."""
        starts = np.maximum(positions - slop, self.words.starts[text_ids])
        ends = np.minimum(positions + slop + 1, self.words.starts[text_ids + 1])
        low, high = (
            np.searchsorted(self._keys, (word_id << 32) + bound)
            for bound in (starts, ends)
        )
        return low < high


@dataclass(frozen=True)
class Postings:
    """An indexed template: the word id at each offset, plus its anchor and phrase offsets."""

    words: list[int]
    rarities: np.ndarray
    anchors: list[int]
    phrases: list[range]
    least_words: int
    slip: int

    def matches(self, occurrences: Occurrences) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each match's first phrase, and the match scores."""
        hits = [occurrences.of(self.words[offset]) for offset in self.anchors]
        text_ids = occurrences.words.text_of(np.concatenate(hits))
        starts = np.concatenate(
            [anchor_hits - offset for anchor_hits, offset in zip(hits, self.anchors)]
        )
        is_present = np.array(
            [
                occurrences.near(word_id, text_ids, starts + i, self.slip)
                for i, word_id in enumerate(self.words)
            ]
        )
        meets_coverage = is_present.sum(axis=0) >= self.least_words
        text_ids, starts = text_ids[meets_coverage], starts[meets_coverage]
        scores = (
            1 - self.rarities @ ~is_present[:, meets_coverage] / self.rarities.sum()
        )

        phrase_positions = np.array(
            [
                self._find(phrase, occurrences, text_ids, starts)
                for phrase in self.phrases
            ]
        )
        has_all_phrases = (phrase_positions >= 0).all(axis=0)
        positions = phrase_positions[0, has_all_phrases]
        scores = scores[has_all_phrases]
        order = np.lexsort((-scores, positions))
        best = order[find_run_boundaries(positions[order])[:-1]]
        return positions[best], scores[best]

    def _find(
        self,
        phrase: range,
        occurrences: Occurrences,
        text_ids: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the phrase position closest to the expected one for each candidate, or -1."""
        positions = np.full(len(starts), -1)
        for shift in sorted(range(-self.slip, self.slip + 1), key=abs, reverse=True):
            is_present = [
                occurrences.near(self.words[i], text_ids, starts + shift + i)
                for i in phrase
            ]
            positions = np.where(
                np.all(is_present, axis=0), starts + shift + phrase.start, positions
            )
        return positions


def _words(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(_NORMALISATION_TABLE).split()
    ]


def _build_vocabulary(templates: Sequence[LicenceTemplate]) -> list[str]:
    return sorted({word for template in templates for word in _words(template.text)})


def _index_template(
    template: LicenceTemplate, vocabulary: list[str], idf: Mapping[str, float]
) -> Postings:
    words = _words(template.text)

    def locate_phrase(phrase: list[str]) -> range:
        for start in range(len(words)):
            if phrase and words[start : start + len(phrase)] == phrase:
                return range(start, start + len(phrase))
        raise ValueError(f"{phrase} is not a phrase of {template.text!r}")

    coverage = template.min_coverage if template.phrases else 1
    min_words = max(1, ceil(coverage * len(words)))
    idf_weights = np.array([idf[word] for word in words])
    return Postings(
        words=[vocabulary.index(word) for word in words],
        rarities=idf_weights,
        anchors=np.argsort(-idf_weights, kind="stable")[
            : len(words) - min_words + 1
        ].tolist(),
        phrases=[
            locate_phrase(_words(phrase))
            for phrase in template.phrases or [template.text]
        ],
        least_words=min_words,
        slip=len(words) // WORDS_PER_SLIP if template.phrases else 0,
    )
