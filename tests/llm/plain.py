"""Brute-force reference implementations of the corpus operators on lists of (doc_id, text)."""

import bisect
import hashlib
import itertools
import re
import struct
import zlib
from collections import defaultdict
from functools import cache

from tokenizers import Tokenizer

from packhouse.llm.tokens import resolve_tokenizer_path

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def make_ngrams(items, n):
    """Return all n-grams of ``items``. Non-empty input shorter than ``n`` gives a single n-gram."""
    starts = range(max(len(items) - n + 1, bool(items)))
    return [tuple(items[start : start + n]) for start in starts]


def find_high_confidence_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * d - 9 * (d > 4) for d in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_benchmark_matches(docs, items, window):
    """Yield the matched word positions and matched benchmark item IDs for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in make_ngrams(words(text), window):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for _, text in docs:
        doc_words, hit_positions, matched_ids = words(text), set(), set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if ids := item_ids_by_ngram.get(
                    tuple(doc_words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def token_ids(text, name="word_bpe_49k.json"):
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def encode_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids):
    return zlib.crc32(encode_token_ids(ids))


def remove_boilerplate_lines(docs, min_length=40, min_documents=5):
    """Yield each document's original lines and the lines kept after boilerplate removal."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower(line.strip(WHITE_SPACE))] |= {doc_id} - {None}

    def should_keep(doc_id, line):
        key = lower(line.strip(WHITE_SPACE))
        is_frequent = (
            len(key) >= min_length and len(doc_ids_by_line[key]) >= min_documents
        )
        return not is_frequent or doc_id == max(doc_ids_by_line[key])

    for doc_id, text in docs:
        lines = (text or "").split("\n")
        yield lines, [line for line in lines if should_keep(doc_id, line)]


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(docs, shingle_size, threshold_percent=80):
    """Return (doc_id, n_shingles, component_id, kept) per document using all-pairs Jaccard."""
    shingles = {
        doc_id: set(map(hash, make_ngrams(lower(text).encode().split(), shingle_size)))
        for doc_id, text in docs
    }
    edges = [
        (left, right)
        for (left, a), (right, b) in itertools.combinations(shingles.items(), 2)
        if 100 * min(len(a), len(b)) >= threshold_percent * max(len(a), len(b), 1)
        and 100 * (n_common := len(a & b))
        >= threshold_percent * (len(a) + len(b) - n_common)
    ]
    component_ids = find_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    ]


def count_best_fit_sequences(lengths, capacity):
    """Return the number of sequences used by best-fit-decreasing bin packing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def resolve_overlapping_matches(matches):
    """Drop nested (start, end, priority) matches, then resolve overlaps greedily by priority."""
    outermost = [
        (start, end, priority)
        for start, end, priority in matches
        if not any(
            s <= start and end <= e and (s, -e, p) < (start, -end, priority)
            for s, e, p in matches
        )
    ]
    selected = []
    for start, end, priority in sorted(outermost, key=lambda match: match[2]):
        if all(end <= s or e <= start for s, e, _ in selected):
            selected.append((start, end, priority))
    return sorted(selected)
