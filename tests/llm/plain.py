"""Naive pure-Python reference implementations of the text operators, used to compute expected results."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations


def sha256_hex(value):
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def remove_repeated_substrings(rows, min_length=50):
    """Yield the removed spans and the remaining bytes for each row."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row[0], row[1].encode()) for row in rows if None not in row[:2]
    ):
        for start in range(len(text) - min_length + 1):
            first_doc_ids.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in rows:
        text = (text or "").encode()
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], bytes(
            b for b, removed in zip(text, removal_mask) if not removed
        )


def compute_word_stats(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def terms(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def contamination(texts, items, ngram_size=10):
    """Yield n_words, n_hit and the sorted ids of the matching benchmark items for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words, hit_positions, matched_ids = terms(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), len(hit_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def count_shingles(text):
    words = text.encode().lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def find_duplicate_clusters(rows, threshold=0.8):
    """Map each id to the minimum id in its component, linking pairs with weighted Jaccard similarity >= ``threshold``."""
    shingle_counts = {
        doc_id: count_shingles(text)
        for doc_id, text in rows
        if None not in (doc_id, text)
    }
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, shingles in shingle_counts.items():
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left, right in {
        pair
        for group in set(map(tuple, doc_ids_by_shingle.values()))
        for pair in combinations(group, 2)
    }:
        overlap = (shingle_counts[left] & shingle_counts[right]).total()
        if (
            overlap
            / (shingle_counts[left].total() + shingle_counts[right].total() - overlap)
            >= threshold
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def _extract_digits(value):
    return re.sub("[^0-9]", "", value)


_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(_extract_digits(value)) <= 19
        and passes_luhn(_extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_strict_pii_spans(text):
    """Return (kind, start, end) for each PII span matched by the strict patterns."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
