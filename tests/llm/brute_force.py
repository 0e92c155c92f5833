"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter

from xxhash import xxh64


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_duplicate_window_positions(sequences, width):
    """Return each sequence's positions covered by a window that repeats within or across them."""
    windows = [
        [seq[i : i + width] for i in range(len(seq) - width + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    return [
        {
            p
            for i, window in enumerate(seq_windows)
            if counts[window] > 1
            for p in range(i, i + width)
        }
        for seq_windows in windows
    ]


def positions_to_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def fingerprint(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_words + 1, 1 if words else 0))
    shingles = [" ".join(words[i : i + shingle_words]) for i in starts]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    labels = {}
    for start in sorted(nodes):
        frontier = [] if start in labels else [start]
        labels.setdefault(start, start)
        while frontier:
            current = frontier.pop()
            neighbors = [
                node for node in nodes if node not in labels and has_edge(current, node)
            ]
            labels |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return labels


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_rule_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(find_duplicate_window_positions([tuple(words)], 3)[0])
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }
