"""Brute-force reference implementations of the operators in pure Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import groupby


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def similarity_classes(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    """Cluster documents by Jaccard similarity and return (doc_id, class_id, class_size, n_links) for each row."""

    def build_shingles(text: str | None) -> set:
        tokens = words(text)
        return (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else {text or ""}
        )

    def is_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return intersection_size >= threshold * (
            len(left) + len(right) - intersection_size
        )

    shingle_sets = [build_shingles(text) for _, text in rows]
    neighbours = [
        {j for j, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    result = []
    for (doc_id, _), members in zip(rows, neighbours):
        n_links = len(members) - 1
        while (
            expanded := set().union(*(neighbours[member] for member in members))
        ) != members:
            members = expanded
        member_ids = [
            rows[member][0] for member in members if rows[member][0] is not None
        ]
        result.append((doc_id, min(member_ids, default=None), len(members), n_links))
    return result


def contamination(text: str | None, items: list[tuple], window: int) -> tuple:
    """Return the word count, the contaminated word count and the sorted IDs of the matching benchmark items."""
    tokens = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = words(item_text)
        ngram_size = min(len(item_tokens), window)
        ngrams = {
            tuple(item_tokens[i : i + ngram_size])
            for i in range(len(item_tokens) - ngram_size + 1)
            if ngram_size
        }
        for i in range(len(tokens) - ngram_size + 1):
            if tuple(tokens[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        tuple(sorted(str(item_id) for item_id in matched_ids - {None})),
    )


def without_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Remove duplicate substrings and return (doc_id, n_bytes, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + window])
        for text in texts
        for i in range(len(text) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask, span_end = [], 0
        for i in range(len(text)):
            if (
                i + window <= len(text)
                and window_counts[hash(text[i : i + window])] > 1
            ):
                span_end = i + window
            duplicate_mask.append(i < span_end)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
                remaining_bytes,
            )
        )
    return result
