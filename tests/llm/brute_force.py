"""Brute-force reference implementations of the corpus operators over ``(doc_id, text)`` rows."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def covered_positions(starts, width: int) -> set[int]:
    return {start + offset for start in starts for offset in range(width)}


def contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = tuple(words(ascii_lower(text)))
    return frozenset(sliding_windows(tokens, min(width, len(tokens))) if tokens else ())


def similar_pairs(
    sets: dict, threshold_percent: int = 75
) -> set[tuple[int, int, int, int]]:
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return {pair for pair in candidates if 100 * pair[2] >= threshold_percent * pair[3]}


def connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b, *_ in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def components(rows, width: int = 5, threshold_percent: int = 75) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = connected_components(
        shingle_sets, similar_pairs(shingle_sets, threshold_percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]


def contamination(rows, items, width: int = 10) -> list[tuple]:
    """Return each document's ``doc_id``, word count, matched word positions and matched benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in (
            sliding_windows(tokenize(text), min(width, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            item_ids_by_window[window].add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    results = []
    for doc_id, text in rows:
        matched_positions, item_ids = set(), set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(tokenize(text), length)):
                if window in item_ids_by_window:
                    matched_positions |= covered_positions([start], length)
                    item_ids |= item_ids_by_window[window]
        results.append(
            (
                doc_id,
                len(tokenize(text)),
                matched_positions,
                sorted(str(item) for item in item_ids - {None}),
            )
        )
    return results


def quality(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    window_counts = Counter(sliding_windows(tokens, 8))
    n_repeat_words = len(
        covered_positions(
            (
                start
                for start, window in enumerate(sliding_windows(tokens, 8))
                if window_counts[window] > 1
            ),
            8,
        )
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    patterns = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    )
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def entropy(text: str) -> float:
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def find_duplicate_byte_positions(rows, width: int = 100) -> dict[int, set[int]]:
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        duplicate_starts = []
        for start, window in enumerate(sliding_windows((text or "").encode(), width)):
            if window in seen:
                duplicate_starts.append(start)
            seen.add(window)
        duplicate_positions[doc_id] = covered_positions(duplicate_starts, width)
    return duplicate_positions


def find_duplicate_word_positions(rows, width: int = 50) -> dict[int, set[int]]:
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        doc_windows = sliding_windows(tuple(words(text)), width)
        duplicate_positions[doc_id] = covered_positions(
            (start for start, window in enumerate(doc_windows) if window in seen), width
        )
        seen.update(doc_windows)
    return duplicate_positions


def drop_positions(sequence, positions: set[int]) -> list:
    return [element for pos, element in enumerate(sequence) if pos not in positions]


def match_url_rule(url: str | None, rules) -> tuple:
    """Return the URL's host and path, and the name and verdict of the longest matching rule."""
    host_and_path = re.split(r"[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, best_rule and best_rule.name, best_rule and best_rule.verdict


def page_rank(links, seeds: dict[str, float], damping: float = 0.85) -> Counter:
    edges = {(source, target) for source, target in links if source != target}
    out_degrees = Counter(source for source, _ in edges)
    scores = Counter(seeds)
    for _ in range(300):
        previous_scores, scores = scores, Counter(seeds)
        for source, target in edges:
            scores[target] += damping * previous_scores[source] / out_degrees[source]
    return scores
