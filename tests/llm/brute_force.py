"""Brute-force reference implementations of the corpus operators. ``docs`` is a list of (id, text) tuples."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

WHITESPACE = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def remove_duplicate_byte_spans(
    docs: list[tuple], window_size: int
) -> dict[int, tuple[bytes, list]]:
    """Return the retained bytes and removed spans for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            retained_bytes,
            [match.span() for match in re.finditer(b"x+", removal_mask)],
        )
    return result


def remove_duplicate_word_spans(
    docs: list[tuple], window_size: int
) -> dict[int, list[str]]:
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window_size)
        }
        result[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        seen.update(ngrams)
    return result


def near_duplicate_groups(
    docs: list[tuple], shingle_size: int, threshold_pct: int
) -> dict[int, tuple[int, int, bool]]:
    """Return each document's distinct shingle count, its component ID, and whether it has that component's lowest ID."""
    shingle_sets = {}
    for doc_id, text in docs:
        words = split_words((text or "").translate(_LOWER))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }

    def is_similar(left: set, right: set) -> bool:
        if not left or 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            return False
        intersection_size = len(left & right)
        return 100 * intersection_size >= threshold_pct * (
            len(left) + len(right) - intersection_size
        )

    roots = components(
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ]
    )
    return {
        doc_id: (len(shingles), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, shingles in shingle_sets.items()
    }


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in component_by_node.items()
        if node != min(members)
    }


def remove_shared_lines(docs: list[tuple]) -> dict[int, tuple[str, int, int]]:
    """Return the deduplicated text, original line count and dropped line count for each document."""

    def normalize(line: str) -> str:
        return line.strip(WHITESPACE).translate(_LOWER)

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in docs}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    result = {}
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or doc_id == min(doc_ids_by_line[normalize(line)])
        ]
        result[doc_id] = (
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return result


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def strong_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def alignment_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def phrases(text: bytes, sample: bytes) -> int:
    """Count the phrases in a greedy parse of ``text``. A byte missing from ``sample`` counts as one phrase."""
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count
