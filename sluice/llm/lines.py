"""Removing lines that repeat an earlier line exactly or within a few edits.

Two lines within k edits share at least one of k + 1 segments, at nearly the
same place. The shorter a line, the fewer edits make it another one, so every
``CHARS_PER_EDIT`` characters allow one edit, up to a limit. Each line is filed under its segments
and the range its length falls in, and looked up by its own substrings at
the places where a partner's segment can lie. The few lines that find a
partner are compared by a bit-parallel edit distance that only follows the
band around the diagonal.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.plans.workspace import materialize

#: Lengths that share an index, and characters of the shorter line for each edit that it allows.
LENGTH_RANGE, CHARS_PER_EDIT = 16, 16

#: Words of 64 bits in the bitmap that tells which lines to compare; a power of two. All executors hold the bitmap.
BITMAP_WORDS = 1 << 20


def within_edits(left: Column, right: Column, max_edits: int, allowed: Column | None = None) -> Column:
    """Whether two texts are at most ``max_edits`` insertions, deletions or substitutions apart.

    ``allowed`` may set a lower limit for each pair.

    Bit d of lane e says that the first j characters of ``right`` and the
    first j + d - max_edits of ``left`` are at most e edits apart.
    """
    width = 2 * max_edits + 1
    full = (1 << width) - 1
    chars = [F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)) for text in (left, right)]

    def matches(a: Column, char: Column, j: Column) -> Column:
        bits = F.lit(0).cast("bigint")
        for d in range(width):
            same = F.coalesce(F.get(a, j + (d - max_edits)) == char, F.lit(False))
            bits = bits + F.when(same, F.lit(1 << d)).otherwise(F.lit(0))
        return bits

    def step(lanes: Column, match: Column) -> Column:
        old = [F.shiftright(lanes, width * e).bitwiseAND(full) for e in range(max_edits + 1)]
        new = [old[0].bitwiseAND(match)]
        for e in range(1, max_edits + 1):
            edited = old[e - 1].bitwiseOR(F.shiftright(old[e - 1], 1)).bitwiseOR(F.shiftleft(new[e - 1], 1))
            new.append(old[e].bitwiseAND(match).bitwiseOR(edited).bitwiseAND(full))
        packed = new[0]
        for e in range(1, max_edits + 1):
            packed = packed.bitwiseOR(F.shiftleft(new[e], width * e))
        return packed

    start = sum(((1 << (e + 1)) - 1) << (max_edits + width * e) for e in range(max_edits + 1))
    # one-element arrays bind the characters and the matches, so that each is worked out once
    pair = F.array(F.struct(chars[0].alias("a"), chars[1].alias("b")))
    found = F.transform(pair, lambda p: F.transform(p["b"], lambda char, j: matches(p["a"], char, j)))
    lanes = F.get(F.transform(found, lambda m: F.aggregate(m, F.lit(start).cast("bigint"), step)), F.lit(0))
    apart = F.char_length(left) - F.char_length(right)
    allowed = F.lit(max_edits) if allowed is None else allowed
    place = F.greatest(F.lit(0), apart + max_edits + allowed * width)
    reached = F.call_function("shiftright", lanes, place)
    return F.when(F.abs(apart) <= allowed, reached.bitwiseAND(1) == 1).otherwise(False)


def allowed_edits(chars: Column, max_edits: int) -> Column:
    """Edits up to which a line of so many characters counts as repeated by a line of no fewer."""
    return F.least(F.lit(max_edits), F.floor(chars / CHARS_PER_EDIT).cast("int"))


def with_segment_keys(lines: DataFrame, max_edits: int, look_up: bool) -> DataFrame:
    """One row per ``key`` a line is filed under or, with ``look_up``, under which a partner may be filed.

    ``lines`` has a ``line`` and its length in ``chars``. Lines of one length
    range have segments of the same length. Segment i is placed from the
    nearer end of the line; if it is the first one that k edits left whole in
    a suitable way, i edits at most lie before it and k - i behind it, which
    bounds how far it has moved.
    """

    def spots(edits: int) -> Column:
        found = []
        for i in range(edits + 1):
            moved = min(i, edits - i) if look_up else 0
            for shift in range(-moved, moved + 1):
                for longer in (0, -edits, edits) if look_up else (0,):
                    values = {"edits": edits, "segment": i, "shift": shift, "longer": longer}
                    found.append(F.struct(*(F.lit(v).alias(k) for k, v in values.items())))
        # a line slightly above the next limit can have a partner below it
        above = F.col("chars") >= (edits + 1) * CHARS_PER_EDIT + edits if edits < max_edits else F.lit(False)
        return F.when((F.col("chars") >= edits * CHARS_PER_EDIT) & ~above, F.array(*found)).otherwise(
            F.slice(F.array(found[0]), 1, 0))

    range_of = lambda length: F.floor(length / LENGTH_RANGE).cast("int")
    edits, segment, shift, longer = (F.col(f"spot.{name}") for name in ("edits", "segment", "shift", "longer"))
    # a small expression per row, as the compiler gives up on one for all spots
    rows = lines.withColumn("spot", F.explode(F.concat(*map(spots, range(1, max_edits + 1)))))
    rows = rows.withColumn("range", range_of(F.col("chars") + longer))
    rows = rows.where((F.col("range") * LENGTH_RANGE > edits)
                      & ((longer == 0) | (F.col("range") != range_of(F.col("chars")))))
    rows = rows.withColumn("size", F.floor(F.col("range") * LENGTH_RANGE / (edits + 1)).cast("int"))
    start = F.when(2 * segment <= edits, F.col("size") * segment).otherwise(
        F.col("chars") - F.col("size") * (edits + 1 - segment)) + shift
    rows = rows.withColumn("start", start).where("start >= 0")
    key = F.xxhash64("range", edits, segment, F.call_function("substring", "line", F.col("start") + 1, F.col("size")))
    return rows.withColumn("key", key).drop("spot", "range", "size", "start")


def letter_counts(line: Column) -> Column:
    """How often each letter a to z and the space occur."""
    without = lambda letter: F.length(line) - F.length(F.replace(line, letter, F.lit("")))
    return F.transform(F.array(*(F.lit(c) for c in string.ascii_lowercase + " ")), without)


def counts_apart(left: Column, right: Column) -> Column:
    """Sum of the differences of two letter counts; one edit changes it by 2 at most."""
    gaps = F.zip_with(left, right, lambda a, b: F.abs(a - b))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _lines(docs: DataFrame) -> DataFrame:
    """``id, no, line`` for every line that isn't blank."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("no", "line"))
    return lines.where(F.trim("line") != "")


def _with_hashes(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """The ``lines`` whose hash ``own`` is one of the distinct ``hashes``.

    A bitmap of the hashes leaves out most other lines where they are read, so
    that only the rest is shuffled.
    """
    word, bit = F.col("own").bitwiseAND(BITMAP_WORDS - 1), F.shiftrightunsigned("own", 58).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    bitmap = hashes.groupBy(word.alias("word")).agg(bits.alias("bits"))
    likely = lines.join(F.broadcast(bitmap), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")
    return likely.join(hashes, "own", "left_semi")


def _near_lines(texts: DataFrame, folder: str, max_edits: int) -> DataFrame:
    """``id, no`` of the lines that are within the allowed edits of a different, earlier line."""
    lines = _lines(texts).withColumn("chars", F.char_length("line")).where(F.col("chars") >= CHARS_PER_EDIT)
    lines = lines.withColumn("own", F.xxhash64("line"))
    keyed = lambda lines, look_up: with_segment_keys(lines, max_edits, look_up)
    filed = keyed(lines, False).select("key", F.col("own").alias("other")).repartition("key").distinct()
    asked = keyed(lines, True).select("key", "own")
    same = (asked["key"] == filed["key"]) & (asked["own"] != filed["other"])
    able = materialize(asked.join(filed, same, "left_semi").select("own").distinct(), f"{folder}/able")
    picked = materialize(_with_hashes(lines, able).select("id", "no", "line"), f"{folder}/picked")
    firsts = picked.groupBy("line").agg(F.min(F.struct("id", "no")).alias("first"))
    firsts = firsts.select("*", F.char_length("line").alias("chars"), letter_counts(F.col("line")).alias("counts"))
    firsts = materialize(firsts, f"{folder}/firsts")
    later = keyed(firsts, True)
    earlier = keyed(firsts, False)
    earlier = earlier.select(*(F.col(c).alias(f"{c}_") for c in ("key", "line", "first", "counts", "chars")))
    # letter counts rule most pairs out before their characters are compared
    allowed = allowed_edits(F.least("chars", "chars_"), max_edits)
    close = counts_apart(F.col("counts"), F.col("counts_")) <= 2 * allowed
    near = later.join(earlier, (F.col("key") == F.col("key_")) & (F.col("first_") < F.col("first")) & close
                      & within_edits(F.col("line"), F.col("line_"), max_edits, allowed), "left_semi")
    return picked.join(near.select("line").distinct(), "line", "left_semi").select("id", "no")


def remove_repeated_lines(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                          max_edits: int = 2) -> DataFrame:
    """Remove lines equal to an earlier line, or within ``max_edits`` edits of a different earlier one.

    Lines come in the order of document id and place in the text, and all are
    judged on the input. A pair allows one edit for every 16 characters of its
    shorter line: lines of 32 or more characters may differ by 2 edits, those
    of 16 to 31 by one, and shorter ones have to be equal. Blank lines always
    stay. Returns all columns of ``docs`` with the lines that are left, and
    adds ``n_lines`` (before), ``n_repeated`` and ``n_near`` (lines removed as
    equal and as similar). Columns of ``docs`` named like an added one are
    replaced. Null texts stay null and rows with a null id stay as they are.
    ``folder`` is a fresh shared folder.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    # two hashes and the length stand for a line's text
    lines = _lines(texts).select(F.xxhash64("line").alias("one"), F.hash("line").alias("two"),
                                 F.length("line").alias("size"), "id", "no")
    firsts = lines.groupBy("one", "two", "size").agg(F.min(F.struct("id", "no")).alias("first"))
    repeated = lines.join(firsts, ["one", "two", "size"]).where(F.struct("id", "no") > F.col("first"))
    near = _near_lines(texts, folder, max_edits)
    gone = repeated.select("id", "no", F.lit(0).alias("near")).unionByName(near.withColumn("near", F.lit(1)))
    gone = gone.groupBy("id", "no").agg(F.min("near").alias("near"))
    gone = gone.groupBy(F.col("id").alias("gone_id")).agg(
        F.collect_list("no").alias("gone"), F.sum("near").alias("n_near"))
    gone = materialize(gone, f"{folder}/gone")
    rest = [c for c in docs.columns if c not in (text_col, "n_lines", "n_repeated", "n_near")]
    rows = docs.select(F.struct(*rest).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # merged at any size, so that needs measured on little data hold for much
    both = rows.join(gone.hint("merge"), F.col("id") == F.col("gone_id"), "left")
    own, untouched = F.split("text", "\n"), F.col("gone").isNull()
    kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("gone"))
    left = F.array_join(F.transform(kept, lambda i: F.get(own, i)), "\n")
    columns = [F.when(untouched, F.col("text")).otherwise(left).alias(c) if c == text_col else F.col("row")[c].alias(c)
               for c in docs.columns if c in rest or c == text_col]
    near_count = F.coalesce("n_near", F.lit(0)).cast("bigint")
    removed = F.when(untouched, 0).otherwise(F.size("gone")).cast("bigint")
    before = F.when(F.col("text").isNull(), 0).otherwise(F.size(own)).cast("bigint")
    return both.select(*columns, before.alias("n_lines"), (removed - near_count).alias("n_repeated"),
                       near_count.alias("n_near"))
