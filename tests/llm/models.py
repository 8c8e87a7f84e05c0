"""Plain one-document-at-a-time versions of the text operators, for comparison."""

from __future__ import annotations

import hashlib
import re

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    found = plain_words(text)
    return sorted((k, label) for phrase, label in phrases.items() for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split())


def contamination(text: str | None, items: list[tuple[int, str | None]], window: int = 13) -> tuple[int, int, list[str]]:
    found, hit, names = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        size = min(window, len(own))
        patterns = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
        for k in range(len(found) - size + 1):
            if size and tuple(found[k : k + size]) in patterns:
                hit.update(range(k, k + size))
                names.update([] if item is None else [str(item)])
    return len(found), len(hit), sorted(names)


def shingles(text: str | None, size: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not found:
        return frozenset()
    return frozenset(tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1)))


def near_duplicates(docs: list[tuple[int | None, str | None]], size: int, threshold: int) -> list[tuple[int | None, int, int | None]]:
    sets = [shingles(text, size) for _, text in docs]
    parent = list(range(len(docs)))

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(docs)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= threshold * (len(sets[a]) + len(sets[b]) - shared):
                parent[root(a)] = root(b)
    members: dict[int, list[int]] = {}
    for k, (doc, _) in enumerate(docs):
        if doc is not None:
            members.setdefault(root(k), []).append(doc)
    return [(doc, len(sets[k]), min(members.get(root(k), [0])) if members.get(root(k)) else None) for k, (doc, _) in enumerate(docs)]


ASSIGN = re.compile(r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def clear_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assignments, access identifiers and hexadecimal strings."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def url_rule(url: str | None, rules: dict[str, str]) -> tuple[str, str, str | None]:
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    host = host.translate(UPPER)
    fitting = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fitting, key=len, default=None)
