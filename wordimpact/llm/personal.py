"""Finding personal data in texts: fixed forms first, then what stands in the same places.

E-mail addresses, IP addresses, payment cards and phone numbers of a fixed
form are found by pattern and checked (number ranges, check digits).  They
are the seeds for finding identifiers of other forms: the two words before
a seed make a lexical pattern, a pattern is trusted as far as what follows
it is known, and what follows trusted patterns becomes known in turn and
leads to further patterns.  This goes on until no pattern is added.  Equal
texts count once.  Only identifier-like tokens
(with several digits, or an ``@``) can be found, and only patterns with
several different known values are used, so common words teach nothing.

Positions count code points; ends are exclusive.  All work is done by
built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept
from wordimpact.sources.tables import read_table

#: In the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone")

# The forms, written so that no start within a run of equal characters is
# tried twice: a match begins where such a run or the last match ends.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Tokens that may identify someone; at least four digits or an ``@`` are asked for besides.
TOKEN = r"(?<![A-Za-z0-9@._+()/:-])[A-Za-z0-9@._+()/:-]{6,}+"

SPAN = "struct<start: int, stop: int, value: string, before: string>"
CUT = "struct<start: int, stop: int, name: string>"

#: Long arrays are gone through in blocks of this many items.
BLOCK = 256

#: Beyond the last place of any text.
LAST = (1 << 31) - 1

#: A pattern needs this many different known values, and this share of known ones among its places without unknown ones.
LEAST_VALUES = 3
LEAST_TRUST = 0.8


def blocks(items: Column, size: int = BLOCK) -> Column:
    """An array cut into arrays of ``size`` items; the last one may be shorter or empty.

    The array is passed on as the only item of another, so that it is computed once and not for every block.
    """
    cut = lambda whole: F.transform(F.sequence(F.lit(0), F.size(whole), F.lit(size)), lambda i: F.slice(whole, i + 1, size))
    return F.flatten(F.transform(F.array(items), cut))


def gathered(items: Column, carry: Column, step, kind: str) -> Column:
    """What ``step`` gives for each item in order, in one array of ``kind``.

    ``step(carry, item)`` returns the next carry and an array of results.
    Results are joined within blocks first, so that a long array is not
    copied for every item.
    """
    state = lambda carry, found: F.struct(carry.alias("carry"), found.alias("found"))

    def add(now: Column, item: Column) -> Column:
        after, found = step(now["carry"], item)
        return state(after, F.concat(now["found"], found))

    def add_block(now: Column, block: Column) -> Column:
        ended = lambda inner: state(inner["carry"], F.concat(now["found"], F.array(inner["found"])))
        return F.aggregate(block, state(now["carry"], F.array().cast(f"array<{kind}>")), add, ended)

    return F.aggregate(blocks(items), state(carry, F.array().cast(f"array<array<{kind}>>")), add_block, lambda now: F.flatten(now["found"]))


def matches(text: Column, pattern: str) -> Column:
    """Every match with its place and the text since the match before it."""
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(at: Column, x: Column) -> tuple[Column, Column]:
        begin = at + F.length(x["piece"])
        end = begin + F.length(x["value"])
        return end, F.array(F.struct(begin.alias("start"), end.alias("stop"), x["value"].alias("value"), x["piece"].alias("before")))

    paired = F.zip_with(F.slice(pieces, F.lit(1), F.size(values)), values, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))
    return gathered(paired, F.lit(0), place, SPAN)


def apart(tokens: Column, base: Column) -> Column:
    """The tokens that overlap no span of ``base``; tokens do not overlap each other.

    All are walked through in order of start.  A token waits until the next
    one begins, as spans that begin within it drop it.
    """

    def event(start: Column, stop: Column, is_token: bool, value: Column | None = None, before: Column | None = None) -> Column:
        value, before = (F.lit("") if c is None else c for c in (value, before))
        return F.struct(start.alias("start"), F.lit(is_token).alias("token"), stop.alias("stop"), value.alias("value"), before.alias("before"))

    walked = F.transform(tokens, lambda x: event(x["start"], x["stop"], True, x["value"], x["before"]))
    walked = F.array_sort(F.concat(walked, F.transform(base, lambda x: event(x["start"], x["stop"], False))))
    events = F.concat(walked, F.array(event(F.lit(LAST), F.lit(LAST), True)))
    none, nothing = F.lit(None).cast(SPAN), F.array().cast(f"array<{SPAN}>")

    def step(carry: Column, x: Column) -> tuple[Column, Column]:
        waiting, reach = carry["waiting"], carry["reach"]
        token = F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["value"].alias("value"), x["before"].alias("before"))
        stays = F.when(x["start"] >= waiting["stop"], waiting)
        after = F.when(x["token"], F.when(x["start"] >= reach, token)).otherwise(stays)
        reached = F.when(x["token"], reach).otherwise(F.greatest(reach, x["stop"]))
        return F.struct(after.alias("waiting"), reached.alias("reach")), F.when(x["token"] & waiting.isNotNull(), F.array(waiting)).otherwise(nothing)

    return gathered(events, F.struct(none.alias("waiting"), F.lit(0).alias("reach")), step, SPAN)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    """12 to 19 digits with a right check digit: from the right, every second digit counts double."""
    number = F.reverse(digits(value))

    def worth(i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)).otherwise(digit)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(number)), worth), F.lit(0), lambda a, x: a + x)
    return F.when(F.length(number).between(12, 19), total % 10 == 0).otherwise(F.lit(False))


def is_ip(value: Column) -> Column:
    short = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda x: (F.length(short(x)) <= 3) & (F.coalesce(short(x).cast("int"), F.lit(0)) <= 255))


def fixed_forms(text: Column) -> dict[str, Column]:
    """Spans of each kind; texts that cannot hold a kind are not searched for it."""
    none = F.array().cast(f"array<{SPAN}>")
    search = lambda possible, pattern, right: F.when(possible, F.filter(matches(text, pattern), lambda x: right(x["value"]))).otherwise(none)
    return {
        "email": search(F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        "ip": search(text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), IP, is_ip),
        "card": search(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), CARD, is_card),
        "phone": search(F.contains(text, F.lit("+")), PHONE, lambda v: F.length(digits(v)).between(9, 15)),
    }


def last_words(before: Column) -> Column:
    """The last two words of a text that ends in them, in lower case; else empty."""
    ending = F.regexp_extract(F.right(before, F.lit(80)), r"(\p{L}+[^\p{L}\p{N}]+\p{L}+)[^\p{L}\p{N}]*$", 1)
    return F.lower(F.regexp_replace(ending, r"[^\p{L}\p{N}]+", " "))


def identifiers(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row, a digest of its text, and its spans: fixed forms, and other tokens without a kind."""
    text = F.coalesce("text", F.lit(""))
    like = lambda v: (F.length(digits(v)) >= 4) | F.contains(v, F.lit("@"))
    possible = text.rlike(r"[0-9]") | F.contains(text, F.lit("@"))
    tokens = F.when(possible, F.filter(matches(text, TOKEN), lambda x: like(x["value"]))).otherwise(F.array().cast(f"array<{SPAN}>"))
    found = documents.select(*columns, text.alias("_whole"), F.md5(text.cast("binary")).alias("_text"), *[c.alias(f"_{k}") for k, c in fixed_forms(text).items()], tokens.alias("_tokens"))

    def span(kind: int | None):
        return lambda x: F.struct(
            x["start"].alias("start"), F.lit(kind).cast("int").alias("kind"), x["stop"].alias("stop"), x["value"].alias("value"), last_words(x["before"]).alias("pattern")
        )

    base = F.array_sort(F.concat(*[F.transform(f"_{kind}", span(i)) for i, kind in enumerate(KINDS)]))
    found = found.select(*columns, "_whole", "_text", base.alias("_base"), "_tokens")
    pairs = F.when(F.size("_base") > 0, word_pairs(F.col("_whole")))
    other = F.transform(apart(F.col("_tokens"), F.col("_base")), span(None))
    return found.select(*columns, "_text", "_base", F.filter(other, lambda x: x["pattern"] != "").alias("_other"), pairs.alias("_pairs"))


def word_pairs(text: Column) -> Column:
    """Hashes of all neighbouring words of a text."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def pattern_counts(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, shown``: how often each pattern stands among the word pairs ``h``, each place ``at`` of a ``text`` counted once."""
    hashed = patterns.select("pattern", F.xxhash64(F.split_part("pattern", F.lit(" "), F.lit(1)), F.split_part("pattern", F.lit(" "), F.lit(2))).alias("h"))
    places = pairs.join(hashed, "h").select("pattern", "text", "at").distinct()
    return places.groupBy("pattern").agg(F.count("*").alias("shown"))


def spread_trust(edges: DataFrame, counts: DataFrame) -> DataFrame:
    """``pattern, of``: the patterns trusted for a kind, found in rounds.

    ``edges`` has ``pattern, value, kind, n``, ``counts`` has ``pattern, shown``.
    An unknown value is worth as much as its pattern, so a pattern's trust t
    = (known + t * unknown) / shown, which is known / (shown - unknown).
    Values that follow a trusted pattern are known in the next round.  That
    only ever adds to a pattern's trust, so the rounds end.
    """
    fixed = F.coalesce(F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))), F.lit(0))
    facts = edges.groupBy("pattern").agg(F.sum("n").alias("followed"), fixed.alias("fixed")).join(counts, "pattern", "left")
    bare = F.greatest(F.coalesce("shown", F.lit(0)) - F.col("followed"), F.lit(0))
    facts = kept(facts.select("pattern", "fixed", bare.alias("bare")), "pattern-facts")
    seeds = edges.where("kind is not null").select("value", F.col("kind").alias("of")).distinct()
    known, before = seeds, 0
    while True:
        sure = F.coalesce(F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))), F.lit(0))
        scored = edges.join(known, "value").where("kind is null or kind = of").groupBy("pattern", "of")
        scored = scored.agg(F.countDistinct("value").alias("values"), F.sum("n").alias("known"), sure.alias("sure")).join(facts, "pattern")
        # Fixed forms of other kinds speak against the pattern, as places do that no identifier follows.
        others = F.col("bare") + F.col("fixed") - F.col("sure")
        enough = (F.col("values") >= LEAST_VALUES) & (F.col("known") >= LEAST_TRUST * (F.col("known") + others))
        trusted = kept(scored.where(enough).select("pattern", "of"), "trusted-patterns")
        count = trusted.count()
        if count == before:
            return trusted
        before = count
        known = seeds.unionByName(edges.where("kind is null").join(trusted, "pattern").select("value", "of")).distinct()


def trusted_patterns(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``pattern, kind`` of word pairs that are nearly always followed by data of one kind.

    ``found`` comes from ``identifiers``.  Most word pairs stand before other
    words too.  The texts with fixed forms alone show that, so only the few
    patterns that could be trusted by those are counted in all texts.
    """
    spans = found.select("_text", F.explode(F.concat("_base", "_other")).alias("x")).select("_text", "x.*").where("pattern != ''")
    spans = spans.select("pattern", "value", "kind", F.xxhash64("_text", "start").alias("place")).distinct()
    pairs = kept(spans.groupBy("pattern", "value", "kind").agg(F.count("*").alias("n")), "pattern-values")
    several = pairs.groupBy("pattern").agg(F.countDistinct("value").alias("values"), F.sum("n").alias("followed")).where(F.col("values") >= LEAST_VALUES)
    several = kept(several.select("pattern", "followed"), "patterns")
    here = kept(pattern_counts(found.select(F.xxhash64("_text").alias("text"), F.posexplode("_pairs").alias("at", "h")), several), "pattern-counts")
    likely = several.join(here, "pattern", "left").where(F.col("followed") >= LEAST_TRUST * F.coalesce("shown", F.lit(0)))
    edges = kept(pairs.join(likely.select("pattern"), "pattern"), "pattern-edges")
    likely = spread_trust(edges, here).select("pattern").distinct()
    everywhere = documents.select(F.xxhash64("text").alias("text"), F.posexplode(word_pairs(F.col("text"))).alias("at", "h"))
    counts = kept(pattern_counts(everywhere, likely), "pattern-counts")
    edges = kept(edges.join(likely, "pattern"), "pattern-edges")
    return spread_trust(edges, counts).groupBy("pattern").agg(F.min("of").alias("kind"))


def find_personal_data(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row with its spans of personal data, ``base`` and ``spans``.

    Both are arrays of ``start, kind, stop`` in order of start, then kind, a
    position in ``KINDS``.  ``base`` has the fixed forms; ``spans`` has those
    and what trusted patterns add beside them.  A null text counts as empty,
    repeated rows stay, and ``documents`` is read twice.
    """
    found = kept(identifiers(documents, columns), "identifiers")
    patterns = trusted_patterns(documents, found)
    place = lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["stop"].alias("stop"))
    added = found.select("_text", F.explode("_other").alias("x")).select("_text", "x.start", "x.stop", "x.pattern").join(patterns, "pattern")
    added = added.groupBy("_text").agg(F.collect_set(F.struct("start", "kind", "stop")).alias("_added"))
    base = F.transform("_base", place)
    spans = F.array_sort(F.concat(base, F.coalesce("_added", F.array())))
    return found.join(added, "_text", "left").select(*columns, base.alias("base"), spans.alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """A text with every span replaced by its kind in brackets; of overlapping spans the first one's kind stands for all."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def cut(at: Column, x: Column) -> tuple[Column, Column]:
        clear = F.struct(at.alias("start"), x["start"].alias("stop"), names[x["kind"]].alias("name"))
        return F.greatest(at, x["stop"]), F.when(x["start"] >= at, F.array(clear)).otherwise(F.array().cast(f"array<{CUT}>"))

    # Finding a place in a text takes longer the further on it is, so each block of cuts gets its own part of the text.
    part = lambda cuts: F.substring(text, cuts[0]["start"] + 1, F.element_at(cuts, -1)["stop"] - cuts[0]["start"])
    parts = F.transform(F.filter(blocks(gathered(spans, F.lit(0), cut, CUT)), lambda cuts: F.size(cuts) > 0), lambda cuts: F.struct(cuts.alias("cuts"), part(cuts).alias("part")))

    def replaced(x: Column) -> Column:
        first = x["cuts"][0]["start"]
        return F.array_join(F.transform(x["cuts"], lambda c: F.concat(F.substring(x["part"], c["start"] - first + 1, c["stop"] - c["start"]), c["name"])), "")

    rest = F.substring(text, F.array_max(F.transform(spans, lambda x: x["stop"])) + 1, F.length(text))
    return F.concat(F.array_join(F.transform(parts, replaced), ""), rest)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as ``[EMAIL]``; ``n_chars`` follows.

    Null and empty texts, repeated rows and all other columns, whatever their names, stay as they are.
    """
    found = find_personal_data(documents.select(F.struct(*documents.columns).alias("_row"), "text"), ["_row"])
    text = F.when(F.size("spans") > 0, masked(F.col("_row.text"), F.col("spans"))).otherwise(F.col("_row.text"))
    row = found.select(F.col("_row").withField("text", text).alias("_row"))
    if "n_chars" in documents.columns:
        row = row.select(F.col("_row").withField("n_chars", F.length("_row.text").cast("long")).alias("_row"))
    return row.select("_row.*")


def personal_data_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts of each kind, and the places of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    count = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
