"""Unicode composition (NFC) as a deterministic SQL expression.

Spark calls Java methods only in non-deterministic expressions, and a function
that reads a column of its caller (LATERAL) may hold none. There the letters
are composed from a table instead: for each combining mark, the letters that
take it and what they become.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from functools import cache

LETTER_AND_MARKS = r"\P{M}\p{M}*|\p{M}+"


@cache
def compositions() -> dict[str, tuple[str, str]]:
    """mark -> (letters, composed letters), in one order; from Python's own tables."""
    found: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for c in map(chr, range(0xC0, min(sys.maxunicode, 0xFFFF))):
        parts = unicodedata.decomposition(c).split()
        if len(parts) == 2 and parts[0][0] != "<" and unicodedata.normalize("NFC", c) == c:
            letter, mark = (chr(int(p, 16)) for p in parts)
            if unicodedata.category(mark)[0] == "M" != unicodedata.category(letter)[0]:
                found[mark].append((letter, c))
    return {m: ("".join(a for a, _ in pairs), "".join(b for _, b in pairs)) for m, pairs in sorted(found.items())}


def _quoted(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compose_sql(x: str) -> str:
    """The NFC form of the text ``x``; texts without combining marks stay as they are.

    Marks of a letter are put in canonical order first. A mark that its letter
    can't take stays behind it, and so do later marks of the same class. Vowel
    signs that join one another, as in Tamil, stay apart.
    """
    table = compositions()
    rank = {m: unicodedata.combining(m) for m in table}
    marks = ", ".join(f"{_quoted(m)}, struct({rank[m]} AS r, {_quoted(a)} AS a, {_quoted(b)} AS b)" for m, (a, b) in table.items())
    # One letter and its marks: (letter so far, marks left behind, class of the last of these)
    step = (
        "(s, m) -> IF(m.t.r IS NOT NULL AND s.r < m.t.r AND instr(m.t.a, s.x) > 0, "
        "struct(translate(s.x, m.t.a, m.t.b) AS x, s.left AS left, s.r AS r), "
        "struct(s.x AS x, concat(s.left, m.c) AS left, coalesce(m.t.r, 255) AS r))"
    )
    letter = (
        f"aggregate(array_sort(transform(split(substr(g, 2), ''), (c, i) -> struct(coalesce(tbl[c].r, 255) AS o, i AS i, c AS c, tbl[c] AS t))), "
        f"struct(substr(g, 1, 1) AS x, '' AS left, -1 AS r), {step}, s -> concat(s.x, s.left))"
    )
    whole = f"array_join(transform(regexp_extract_all(({x}), r'{LETTER_AND_MARKS}', 0), g -> IF(length(g) = 1, g, {letter})), '')"
    return f"CASE WHEN ({x}) RLIKE r'\\p{{M}}' THEN array_join(transform(array(map({marks})), tbl -> {whole}), '') ELSE ({x}) END"
