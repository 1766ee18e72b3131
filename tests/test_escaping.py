import os
import re

from pyspark.sql import functions as F
from sluice.jobs import sinks, text

_SIMPLE = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
_BACK = {"\\": "\\", '"': '"', "'": "'", "b": "\b", "t": "\t", "n": "\n", "f": "\f", "r": "\r"}


def escape_ref(s: str) -> str:
    """Escaping as specified, one UTF-16 code unit at a time."""
    data = s.encode("utf-16-be")
    out = []
    for i in range(0, len(data), 2):
        unit = int.from_bytes(data[i:i + 2], "big")
        ch = chr(unit)
        if ch in _SIMPLE:
            out.append(_SIMPLE[ch])
        elif unit < 0x20 or unit > 0x7F:
            out.append("\\u%04X" % unit)
        else:
            out.append(ch)
    return "".join(out)


def unescape_ref(s: str):
    """Decoding as specified; None when a \\u escape is malformed."""
    units, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\":
            units.extend(c.encode("utf-16-be"))
            i += 1
            continue
        if i + 1 == len(s):
            break
        n = s[i + 1]
        if n == "u":
            j = i + 1
            while j < len(s) and s[j] == "u":
                j += 1
            hexd = s[j:j + 4]
            if len(hexd) < 4 or not re.fullmatch(r"[0-9a-fA-F]{4}", hexd):
                return None
            units.extend(int(hexd, 16).to_bytes(2, "big"))
            i = j + 4
        elif n in "01234567":
            j = i + 1
            limit = 3 if n in "0123" else 2
            while j < len(s) and j - (i + 1) < limit and s[j] in "01234567":
                j += 1
            units.extend(chr(int(s[i + 1:j], 8)).encode("utf-16-be"))
            i = j
        elif n in _BACK:
            units.extend(_BACK[n].encode("utf-16-be"))
            i += 2
        else:
            units.extend(n.encode("utf-16-be"))
            i += 2
    return bytes(units).decode("utf-16-be", errors="surrogatepass")


def test_tables_match_specified_rules(spark):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"
    esc = {(r.file_name, r.line_no): r.escaped for r in text.escape_text(spark, root).collect()}
    une = {(r.file_name, r.line_no): (r.unescaped, r.ok) for r in text.unescape_text(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/text_lines.parquet").collect():
        key = (r.file_name, r.line_no)
        assert esc[key] == escape_ref(r.value)
        want = unescape_ref(r.value)
        assert une[key] == (want, want is not None)
        assert all(0x20 <= ord(c) <= 0x7F for c in esc[key])


def test_row_tokens_are_uuid_hex(spark, sf_small):
    toks = sinks.row_tokens(spark, sf_small)
    n = toks.count()
    assert toks.select("token").distinct().count() == n
    assert toks.where(F.col("token").rlike("^[0-9a-f]{12}4[0-9a-f]{3}[89ab][0-9a-f]{15}$")).count() == n
    again = {r.incr_pk: r.token for r in toks.collect()}
    assert again == {r.incr_pk: r.token for r in toks.collect()}
