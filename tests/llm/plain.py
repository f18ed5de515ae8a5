"""Plain-Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, pattern: re.Pattern = PLAIN) -> list[str]:
    return pattern.findall((text or "").translate(LOWER))


def first_copies(docs: dict) -> dict:
    """id -> (id that stays, size of the group)."""
    groups = defaultdict(list)
    for key in sorted(docs):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", docs[key] or "")].append(key)
    return {key: (group[0], len(group)) for group in groups.values() for key in group}


def near_groups(docs: dict) -> dict:
    """id -> smallest id reachable over links of similarity 0.75 or more."""
    sets = {}
    for key, text in docs.items():
        found = words(text, SPACED)
        sets[key] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    group = {key: key for key in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def covered_words(docs: dict, items: dict, size: int = 13) -> dict:
    """id -> (words, words inside an item's window, items found)."""
    windows = defaultdict(set)
    for item, text in items.items():
        found = words(text)
        for i in range(max(1, len(found) - size + 1)) if found else ():
            windows[tuple(found[i:i + size])].add(str(item))
    result = {}
    for key, text in docs.items():
        found, hit, names = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        result[key] = (len(found), len(hit), sorted(names))
    return result


def without_repeats(docs: dict, size: int = 50) -> dict:
    """id -> bytes left after strings of smaller ids are cut out."""
    raw = {key: (text or "").encode() for key, text in sorted(docs.items())}
    first = {}
    for key, text in raw.items():
        for i in range(len(text) - size + 1):
            first.setdefault(text[i:i + size], key)
    result = {}
    for key, text in raw.items():
        gone = {j for i in range(len(text) - size + 1) if first[text[i:i + size]] < key for j in range(i, i + size)}
        result[key] = bytes(b for j, b in enumerate(text) if j not in gone)
    return result


def phrase_places(text: str | None, phrase: str) -> list[int]:
    found, wanted = words(text), phrase.split()
    return [i for i in range(len(found)) if found[i:i + len(wanted)] == wanted]


def row_counts(rows) -> Counter:
    return Counter(map(tuple, rows))
