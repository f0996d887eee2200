"""Plain Python versions of what the operators compute, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, isfinite


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """The three plain patterns, matched one after another."""
    text = text or ""
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def signals(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated runs of three."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(runs)
    inside = {i + j for i, run in enumerate(runs) if count[run] > 1 for j in range(3)}
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)


PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def license_phrases(text: str | None) -> tuple[int, int, int | None, int | None, str]:
    """Words, phrases found, their first and last start, and their labels."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label) for i in range(len(words)) for label, phrase in PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def turns(rows: list[tuple]) -> tuple[int, str, int, str]:
    """Of one conversation's (turn, role, text): turns, their digest, learnt characters and their digest."""
    rows = sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
    learnt = "".join(text or "" for _, role, text in rows if role == "assistant")
    return len(rows), sha(said), len(learnt), sha(learnt)


def nearest(vectors: dict[int, list[float] | None], every: int, k: int) -> set[tuple[int, int, int, int]]:
    """Query, rank, vector and score for the k best of each query."""
    whole = {
        i: [floor(256 * x) for x in v] for i, v in vectors.items()
        if v is not None and all(x is not None and isfinite(x) for x in v)
    }
    found = set()
    for q in (i for i in whole if i % every == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_rule(url: str | None) -> tuple[str, str, str | None]:
    """Host, path and the longest rule that fits."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)
