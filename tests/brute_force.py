"""Plain-Python statements of the text rules and of exact search, used as
independent brute-force checks of the Spark implementations."""

from __future__ import annotations

import math
import re
import unicodedata

from revora.functions import lexicon as L

TOKEN = re.compile(r"[^\W_]+", re.UNICODE)


def tokens(text):
    if text is None:
        return None
    return TOKEN.findall(unicodedata.normalize("NFC", text).lower())


def polarity(toks):
    out = []
    for i, t in enumerate(toks):
        p = 1 if t in L.POSITIVE_CUES else -1 if t in L.NEGATIVE_CUES else 0
        if any(0 <= i - k < len(toks) and toks[i - k] in L.NEGATORS for k in (1, 2)):
            p = -p
        out.append(p)
    return out


def sentiment(text):
    toks = tokens(text)
    if toks is None:
        return None
    if any(t in L.NEUTRAL_CUES for t in toks):
        return "neutral"
    s = sum(polarity(toks))
    return "positive" if s > 0 else "negative" if s < 0 else "neutral"


_CATS = {}
for pt, en in L.PRODUCT_CATEGORIES.items():
    for name in (pt, *en):
        _CATS[name] = pt
_PRODUCT = re.compile(
    r"(?<![^\W_])(" + "|".join(sorted(map(re.escape, _CATS), key=len, reverse=True)) + r") ([A-Z][A-Z0-9]{2,3})(?![^\W_])",
    re.IGNORECASE,
)


def _mentions(text):
    t = unicodedata.normalize("NFC", text)
    found = []
    for m in _PRODUCT.finditer(t):
        code = m.group(2)
        if code != code.upper() or not re.fullmatch(r"[A-Z][A-Z0-9]{2,3}", code):
            continue
        found.append(_CATS[m.group(1).lower()] + " " + code)
    return found


def product(text):
    if text is None:
        return None
    found = _mentions(text)
    return found[0] if found else None


def mention_count(text):
    return 0 if text is None else len(_mentions(text))


_ASPECT = {w: a for a, ws in L.ASPECT_WORDS.items() for w in ws}


def reasons(text):
    if text is None:
        return None
    if sentiment(text) != "negative":
        return []
    norm = unicodedata.normalize("NFC", text).lower()
    found = set()
    for sentence in re.split(r"[.!?\r\n]", norm):
        toks = TOKEN.findall(sentence)
        if any(p < 0 for p in polarity(toks)):
            found.update(_ASPECT[t] for t in toks if t in _ASPECT)
    return sorted(found)


def counts(text):
    out = {}
    for t in tokens(text) or []:
        out[t] = out.get(t, 0) + 1
    return out


def cosine(a, b):
    ca, cb = counts(a), counts(b)
    na = math.sqrt(sum(v * v for v in ca.values()))
    nb = math.sqrt(sum(v * v for v in cb.values()))
    if na == 0 or nb == 0:
        return 0.0
    return sum(v * cb.get(t, 0) for t, v in ca.items()) / (na * nb)


def top_k(query, docs, k):
    """docs: list of (id, text). Exact top-k by rounded cosine, ties to lowest id."""
    scored = [(round(cosine(query, text) if text is not None else 0.0, 6), i) for i, text in docs]
    scored.sort(key=lambda x: (-x[0], x[1]))
    return [(i, s) for s, i in scored[:k]]
