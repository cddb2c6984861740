"""Text expressions and the dictionary matcher used by enrichment.

A dictionary entry (a technology alias or a rule keyword) occurs in a text
where it appears with no word character directly before or after it; a word
character is a Unicode letter, digit, ``+`` or ``#``. So ``java`` is absent
from ``javascript``, ``c`` from ``c++``, and ``c#`` is found.

Matching is an equi-join, not a scan of every (text, entry) pair: both sides
are cut into units (maximal runs of word characters, or one other
character), each text position that can start an entry emits its unit
n-grams up to the longest entry, and n-grams join to entries by value. The join is a plain equi-join, so Spark
broadcasts the dictionary only when its measured size allows and falls back
to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_CHARS = r"\p{L}\p{N}+#"
_UNIT = rf"(?U)[{WORD_CHARS}]+|[^{WORD_CHARS}]"
_IS_WORD = rf"(?U)^[{WORD_CHARS}]"
#: Size of the table that tells whether an entry can start with a unit.
START_WORDS = 256


def collapse_ws(col: Column) -> Column:
    """Whitespace runs (no-break space included) become one space."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def strip_semicolons(col: Column) -> Column:
    return F.replace(col, F.lit(";"), F.lit(""))


def units(col: Column) -> Column:
    return F.regexp_extract_all(col, F.lit(_UNIT), 0)


def dictionary_units(entries: DataFrame, entry_col: str = "entry") -> DataFrame:
    """Entries with their unit count, first unit and word/non-word ends."""
    u = units(F.col(entry_col))
    return (
        entries.withColumn("_u", u)
        .withColumn("n", F.size("_u"))
        .where(F.col("n") > 0)
        .withColumn("first_unit", F.element_at("_u", 1))
        .withColumn("starts_word", F.element_at("_u", 1).rlike(_IS_WORD))
        .withColumn("ends_word", F.element_at("_u", -1).rlike(_IS_WORD))
        .drop("_u")
    )


def first_units(entries: DataFrame) -> tuple[int, Column]:
    """Units of the longest entry, and the hashed first units of all as ``START_WORDS`` 64-bit words, whatever their number."""
    start = F.pmod(F.xxhash64("first_unit"), F.lit(64 * START_WORDS))
    longest, starts = entries.agg(F.max("n"), F.collect_set(start)).first()
    words = [0] * START_WORDS
    for place in starts:
        words[place // 64] |= 1 << place % 64
    return int(longest or 1), F.array(*[F.lit(w - (w >> 63 << 64)) for w in words])


def match_dictionary(texts: DataFrame, key_cols: list[str], text_col: str, entries: DataFrame) -> DataFrame:
    """Every (key, entry) where the entry occurs in the text.

    ``entries`` comes from :func:`dictionary_units`. Units that no entry starts
    with are dropped inside the text's array, so only the few that are left
    become rows: each with the unit before it and the units after it, which
    build the n-grams that join the entries. Returns the key columns and the
    entry columns, one row per distinct (key, entry).
    """
    n_max, starts = first_units(entries)
    t = texts.select(*key_cols, units(F.col(text_col)).alias("u"))

    def can_start(unit):
        place = F.pmod(F.xxhash64(unit), F.lit(64 * START_WORDS)).cast("int")
        return F.getbit(F.get(starts, F.shiftright(place, 6)), place % 64) == 1

    # A unit that can't start an entry leaves NULL in its place.
    places = F.array_compact(F.transform("u", lambda unit, i: F.when(can_start(unit), i)))
    around = F.transform(places, lambda i: F.struct(
        F.get("u", i - 1).alias("prev"), *[F.get("u", i + k).alias(f"u{k}") for k in range(n_max + 1)]
    ))
    rows = t.select(*key_cols, F.inline(around))

    def free(c):
        return F.col(c).isNull() | ~F.col(c).rlike(_IS_WORD)

    grams = F.array(*[
        F.struct(
            F.concat(*[f"u{k}" for k in range(n)]).alias("gram"),
            F.lit(n).alias("gn"),
            free(f"u{n}").alias("free_after"),
        )
        for n in range(1, n_max + 1)
    ])
    exploded = rows.select(*key_cols, free("prev").alias("free_before"), F.explode(grams).alias("g")).select(
        *key_cols, "free_before", "g.*"
    ).where(F.col("gram").isNotNull())
    joined = exploded.join(entries, (F.col("gram") == F.col("entry")) & (F.col("gn") == F.col("n")))
    ok = (F.col("starts_word") | F.col("free_before")) & (F.col("ends_word") | F.col("free_after"))
    payload = [c for c in entries.columns if c not in ("n", "first_unit", "starts_word", "ends_word")]
    return joined.where(ok).select(*key_cols, *payload).distinct()


def clean_description_expr(col: Column) -> Column:
    """Line-wise cleaning of a description; NULL when nothing is left.

    Lines are split at LF, CR or CRLF; control and format characters are
    removed; leading bullets (• · - – — *) and the spaces after them go;
    whitespace runs become one space; lines are trimmed; empty and repeated
    lines are dropped. The result is a fixed point: cleaning it again
    changes nothing.
    """
    lines = F.split(col, r"\r\n|\r|\n")
    cleaned = F.transform(
        lines,
        lambda line: F.regexp_replace(
            F.regexp_replace(
                F.regexp_replace(
                    F.regexp_replace(line, r"[\p{Cc}\p{Cf}]", ""),
                    r"(?U)^(?:\s*[•·\-–—*])+\s*", "",
                ),
                r"(?U)\s+", " ",
            ),
            r"^ | $", "",
        ),
    )
    kept = F.array_distinct(F.filter(cleaned, lambda x: x != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, "\n"))
