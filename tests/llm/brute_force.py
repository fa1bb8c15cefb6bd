"""Plain-Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Documents = list[tuple[int, str]]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text: str) -> str:
    return text.encode().lower().decode()


def consecutive_ranges(positions: set[int]) -> list[tuple[int, int]]:
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in groups)]


def contamination(docs: Documents, items: list[tuple], width: int = 10) -> list[tuple]:
    """Return (doc_id, word count, matched word positions, item ids) for each document."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or "")))

    windows, report = defaultdict(set), []
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - width + 1, 1)):
                windows[words[start : start + width]].add(item_id)
    lengths = set(map(len, windows))
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := windows.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        report.append((doc_id, len(words), sorted(hits), sorted(item_ids)))
    return report


def find_repeated_lines(docs: Documents) -> dict[int, set[int]]:
    seen, removed = set(), defaultdict(set)
    for doc_id, text in sorted(set(docs)):
        stripped = enumerate(line.encode().strip() for line in text.split("\n"))
        lines = [(line_no, line) for line_no, line in stripped if line]
        for (start, a), (_, b), (last, c) in zip(lines, lines[1:], lines[2:]):
            if (a, b, c) in seen:
                removed[doc_id].update(range(start, last + 1))
            seen.add((a, b, c))
    return removed


def find_repeated_bytes(docs: Documents, width: int = 100) -> dict[int, set[int]]:
    seen, removed = set(), defaultdict(set)
    for doc_id, text in sorted(set(docs)):
        data, last_end = text.encode(), 0
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed[doc_id].update(
                    range(max(start, last_end), last_end := start + width)
                )
            seen.add(window)
    return removed


def maximal_repeats(
    strings: list[bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    """Map each maximal repeat to the (string index, offset) of all its occurrences."""
    substring_index = defaultdict(list)
    for i, data in enumerate(strings):
        for start, end in combinations(range(len(data) + 1), 2):
            if end - start >= min_length:
                substring_index[data[start:end]].append((i, start))

    def is_diverse(occurrences, shift):
        adjacent_bytes = [
            strings[i][pos + shift : pos + shift + 1] for i, pos in occurrences
        ]
        return b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1

    return {
        repeat: occurrences
        for repeat, occurrences in substring_index.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(repeat))
    }


def shingles(text: str, width: int = 5) -> frozenset:
    words = tuple(text.encode().lower().split())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(words[start : start + width] for start in starts)


def similar_pairs(docs: Documents, width: int = 5, percent: int = 80) -> list[tuple]:
    """Return (a, b, intersection size, union size) for each pair meeting the Jaccard threshold."""
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    postings = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            postings[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in candidates
    )
    return [pair for pair in overlaps if 100 * pair[2] >= percent * pair[3]]


def find_connected_components(
    docs: Documents, width: int = 5, percent: int = 80
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    for a, b, *_ in similar_pairs(docs, width, percent):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_base_secrets(text: str) -> list[str]:
    assignment_regex = r"(password|passwd|secret|token|api_?key)"
    assignment_regex += r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    matches = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in matches]


def phrase_counts(texts: list[tuple], max_words: int = 4) -> Counter:
    """Count (lang, words) n-grams in (lang, text) rows. The empty n-gram holds the word total."""
    counts = Counter()
    for lang, text in texts:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def find_collocations(
    texts: list[tuple], min_count: int = 30, top: int = 2000
) -> list[tuple]:
    """Return (lang, rank, phrase, count, left count, right count, total words, score) rows."""
    counts = phrase_counts(texts)
    subsumed = set()
    rows_by_lang = defaultdict(list)
    candidates = [
        key for key, count in counts.items() if len(key[1]) > 1 and count >= min_count
    ]
    for lang, words in candidates:
        for start, end in combinations(range(len(words) + 1), 2):
            subphrase = words[start:end]
            if (
                subphrase != words
                and 100 * counts[lang, words] >= 80 * counts[lang, subphrase]
            ):
                subsumed.add((lang, subphrase))
    for lang, words in set(candidates) - subsumed:
        count, splits = counts[lang, words], []
        for split in range(1, len(words)):
            left = counts[lang, words[:split]]
            right = counts[lang, words[split:]]
            splits.append((2_000_000 * count // (left + right), split, left, right))
        score, _, left, right = min(splits)
        rows_by_lang[lang].append(
            (" ".join(words), count, left, right, counts[lang, ()], score)
        )
    return [
        (lang, rank, *row)
        for lang, rows in rows_by_lang.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[-1], -r[1], r[0].encode())), 1
        )
        if rank <= top
    ]


UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def apply_infilling(
    doc_id: int, text: str, unit: str = "word", percent: int = 50
) -> tuple:
    """Return (unit count, form, prefix length, middle length, output text)."""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"42:{doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 80:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Group (conv_id, turn, role, text) rows into ordered (role, text) turns per conversation."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        sort_key = (
            turn is None,
            turn or 0,
            role.encode(),
            hashlib.md5(text.encode()).digest(),
        )
        turns_by_conv[conv_id].append((sort_key, role, text))
    return {
        conv_id: [turn[1:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def chat_digests(rows: list[tuple]) -> list[tuple]:
    """Return (conv_id, turn count, turns digest, answers length, answers digest) rows."""
    digests = []
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        answers = "".join(text for role, text in turns if role == "assistant")
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(answers), sha256(answers))
        )
    return digests
