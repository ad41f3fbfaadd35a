"""Personal data: known forms, and identifiers found by the words that lead up to known ones.

Everything here is built from DataFrame functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import work_root

#: Forms of personal data, in the order in which spans at one place are listed. Possessive
#: repeats keep the matcher from going back over long runs.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold for a form to match at all; the others need a digit.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
#: What looks like an identifier, whose meaning only the words before it can tell: at least five letters
#: and digits, one digit among them, in groups joined by single dots, hyphens or blanks. After a blank only
#: a group with a digit goes on, or up to four capitals before one, so that plain words stay outside.
IDENTIFIER = (r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][.-])(?=[A-Za-z]*+(?:[.-][A-Za-z]++)*+[.-]?+[0-9])[A-Za-z0-9]"
              r"(?:(?:[.-]| (?=(?:[A-Z]{1,4}+ )?+[A-Za-z]*+[0-9]))?+[A-Za-z0-9]){4,}+")
FOUND = "identifier"
KINDS = [*FORMS, FOUND]

#: The two words that lead up to an instance are its pattern; they are sought backwards from it.
LEAD = r"^\s*(\S+\s+\S+)"
#: Matches that are added to a list one by one before a new list begins.
LISTED = 256
#: Rounds of scoring, instances added to a pattern's count to hold back rare ones, and the score that a pattern needs.
ROUNDS, SMOOTHING, CONFIDENT = 3, 2, 0.7


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a form is one: its number ranges, digit counts and check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "phone":
        return size.between(10, 15)
    if kind == "card":
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, i, F.lit(1)).cast("int")
            twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
            return total + F.when((size - i) % 2 == 1, twice).otherwise(digit)

        check = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add)
        return F.when(size.between(14, 19), check % 10 == 0).otherwise(False)
    return F.lit(True)


def located(text: Column, pattern: str, mark: str | None = None) -> Column:
    """``array<struct<start, end, value, lead>>`` of a pattern's matches, leftmost and not overlapping.

    Spark returns matches without places. Splitting the text by the same pattern gives the
    gaps between them, and adding up the lengths of both gives the places, in characters.
    """
    here = F.contains(text, F.lit(mark)) if mark else text.rlike("[0-9]")
    nothing = F.array().cast("array<string>")
    matches = F.when(here, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(nothing)
    gaps = F.when(here, F.split(text, pattern, -1)).otherwise(nothing)
    both = F.arrays_zip(matches.alias("value"), gaps.alias("gap"))
    shape = "array<struct<start:int,end:int,value:string,lead:string>>"

    def add(held: Column, pair: Column) -> Column:
        start = held["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        lead = F.lower(F.reverse(F.regexp_extract(F.reverse(pair["gap"]), LEAD, 1)))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), lead.alias("lead"))
        full = F.size(held["spans"]) >= LISTED
        return F.when(pair["value"].isNull(), held).otherwise(F.struct(
            end.alias("at"), F.when(full, F.array(span)).otherwise(F.concat(held["spans"], F.array(span))).alias("spans"),
            F.when(full, F.concat(held["before"], F.array(held["spans"]))).otherwise(held["before"]).alias("before")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(shape).alias("spans"), F.array().cast(f"array<{shape}>").alias("before"))
    return F.aggregate(both, start, add, lambda held: F.flatten(F.concat(held["before"], F.array(held["spans"]))))


def _scanned(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Known spans and identifier-like words of each text, without the texts: ``own, row_name, known, others``."""
    rows = docs.select(F.col(key).alias("own"), F.coalesce(text, F.lit("")).alias("body"))
    rows = rows.select("own", row_name(F.col("own"), F.col("body")).alias("row_name"),
                       *(located(F.col("body"), p, MARKS.get(k)).alias(k) for k, p in FORMS.items()),
                       located(F.col("body"), IDENTIFIER).alias(FOUND))

    def of(kind: str) -> Column:
        sound = F.filter(kind, lambda s: _valid(kind, s["value"]))
        return F.transform(sound, lambda s: s.withField("kind", F.lit(KINDS.index(kind))))

    known = F.concat(*map(of, FORMS))
    def apart(other: Column) -> Column:
        """What stands before the first known span that the identifier runs into."""
        met = F.filter("known", lambda s: (s["start"] < other["end"]) & (other["start"] < s["end"]))
        size = F.coalesce(F.array_min(F.transform(met, lambda s: s["start"])), other["end"]) - other["start"]
        value = F.regexp_replace(F.substring(other["value"], F.lit(1), size), "[ .-]+$", "")
        return F.struct(other["start"].alias("start"), (other["start"] + F.length(value)).alias("end"),
                        value.alias("value"), other["lead"].alias("lead"))

    return rows.select("own", "row_name", known.alias("known"), F.col(FOUND).alias("others")).withColumn(
        "others", F.filter(F.transform("others", apart), lambda o: o["value"].rlike(f"^{IDENTIFIER}$")))


def row_name(key: Column, text: Column) -> Column:
    """Names a row by its key and text, so that it can be found again after a rerun."""
    return F.concat_ws(":", key.cast("string"), F.hex(F.xxhash64(text)))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``lead``: the word pairs that reliably stand before personal data.

    ``mentions`` has ``lead, value, seed``. Pairs and values form a graph. Known entities
    score 1. In each round a pair scores the mean of its values, held back while these are
    few, and every other value the mean of its pairs. Copies of a mention count once.
    """
    edges = (mentions.where("lead <> ''").groupBy("lead", "value").agg(F.max("seed").alias("seed")).checkpoint())
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        leads = scored.groupBy("lead").agg((F.sum("score") / (F.count("*") + SMOOTHING)).alias("trust"))
        if turn == ROUNDS - 1:
            return leads.where(F.col("trust") >= CONFIDENT).select("lead")
        values = (edges.where("seed = 0").join(leads, "lead").groupBy("value").agg(F.avg("trust").alias("drawn")))
        scored = (edges.join(values, "value", "left")
                  .select("lead", F.when(F.col("seed") == 1, 1.0).otherwise(F.col("drawn")).alias("score"))).checkpoint()
    raise ValueError("at least one round is needed")


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, row_name, spans`` for each document: where its personal data stands.

    ``spans`` is an ``array<struct<start, kind, end>>`` in order of place; ``kind`` is a place in
    ``KINDS``, positions count characters and ``end`` is the first one after the span. Known
    forms seed the search: word pairs that lead up to them across the corpus become patterns,
    and where trusted patterns stand before other identifier-like words, those are spans of
    kind ``identifier``. Null and empty texts have no spans; repeated rows get the same ones.
    """
    work_root(docs.sparkSession)
    scanned = _scanned(docs, text, key).checkpoint()
    mention = scanned.select("row_name", F.explode(F.concat(
        F.transform("known", lambda s: s.dropFields("kind").withField("seed", F.lit(1))),
        F.transform("others", lambda s: s.withField("seed", F.lit(0))))).alias("m")).select("row_name", "m.*")
    found = (mention.where("seed = 0").join(trusted_patterns(mention), "lead").groupBy("row_name")
             .agg(F.collect_set(F.struct("start", F.lit(len(FORMS)).alias("kind"), "end")).alias("found")))
    known = F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                    s["end"].alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return scanned.join(found, "row_name", "left").select(
        F.col("own").alias(key), "row_name", F.array_sort(F.concat(known, F.coalesce("found", none))).alias("spans"))


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``<email>``.

    Overlapping spans are replaced together. Texts without personal data, null texts too,
    and all other columns stay as they are.
    """
    spans = (personal_data(docs, text, key).where(F.size("spans") > 0).groupBy(F.col("row_name").alias("__row_name"))
             .agg(F.first("spans").alias("__spans")))
    names = F.array(*map(F.lit, KINDS))
    body = F.col(text)

    def cut(held: Column, span: Column) -> Column:
        gap = F.substring(body, held["at"] + 1, span["start"] - held["at"])
        name = F.concat(gap, F.lit("<"), F.element_at(names, span["kind"] + 1), F.lit(">"))
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"),
                        F.when(span["start"] < held["at"], held["parts"]).otherwise(
                            F.concat(held["parts"], F.array(name))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("__spans", start, cut, lambda held: F.concat(
        F.array_join(held["parts"], ""), F.substring(body, held["at"] + 1, F.length(body))))
    named = docs.withColumn("__row_name", row_name(F.col(key), F.coalesce(body, F.lit(""))))
    return named.join(spans, "__row_name", "left").withColumn(
        text, F.when(F.col("__spans").isNull(), body).otherwise(clean)).select(*docs.columns)
