"""The Spark parser against a plain Python parser on random text."""

import math
import random
import re

from spacetile.functions.parsing import with_point

_NUM = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
_WS = " \t\n\r\f\v"


def _python_point(text):
    if text is None:
        return None, None
    parts = text.split(",")
    if len(parts) < 2:
        return None, None
    vals = []
    for p in parts[:2]:
        s = p.strip(_WS)
        if not _NUM.fullmatch(s):
            return None, None
        v = float(s)
        if not math.isfinite(v):
            return None, None
        vals.append(v)
    return tuple(vals)


def _random_texts(n, seed):
    rnd = random.Random(seed)
    alphabet = list("0123456789") * 3 + list("+-.eE,, \t") + ["x", "d", "f", "N", "a", "I", "(", ")", ";"]
    out = [None, "", ",", "1,", ",1", "1e400,1", "1e308,1e308", ".,.", "+.5,-.5e-3", "1.,2.", "0x1p3,1", "1d,2"]
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 14))))
    return out


def test_parser_matches_python(spark):
    texts = _random_texts(400, 3)
    df = with_point(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string"), "t")
    got = {r.i: (r.x, r.y) for r in df.collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_point(t), t
