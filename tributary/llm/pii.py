"""Find and mask personal data with built-in functions only.

Regular expressions propose spans, validators (Luhn, mod-97, number ranges)
confirm them, and context words close to a span raise its score.  In a list,
such as card numbers between commas, the words around it count for each member.

Kinds that are always kept once confirmed: ``email``, ``ip``, ``card`` (16 to
19 digits that pass Luhn) and ``phone``.  Two more are added: ``iban``
(confirmed by mod-97) and ``short_card`` (13 to 15 digits that pass Luhn,
kept only where a context word lifts the score to ``MIN_SCORE``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card")
MIN_SCORE = 0.6

# Characters of an IBAN by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Codes of known countries with as many characters as theirs have; others up to the last group with a digit."""
    def body(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return rf"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (rf" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}{body(length)}" for length, codes in _IBAN_LENGTHS.items()]
    other = (
        rf"(?!{'|'.join(_IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}} ?[A-Z0-9]{{4}}"
        r"(?: ?(?=[A-Z]*[0-9])[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]*[0-9])[A-Z0-9]{1,3})?"
    )
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# The look-behinds start a match only where a run of its first characters starts, so that long runs
# are read once; possessive quantifiers (++) never give back what they read.  Runs of digits too short for
# any card are not even proposed.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": _iban_pattern(),
}
# A text without these characters has no match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact)\b",
    "ip": r"(?i)\b(?:ip|address|host|server)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax)\b",
    "iban": r"(?i)\b(?:iban|account|bank|transfer)\b",
}
_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "short_card": 0.4}
_CONTEXT_GAIN = 0.2
# What stands between the members of a list: separators and perhaps a joining word.
_JOINT = r"(?i)^[^\p{L}\p{N}]{0,20}(?:and|or|und|oder|et|ou|y|o|e)?[^\p{L}\p{N}]{0,20}$"
# Matches that are located, or masked, at a time.
RUN = 500
_SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,score:double>"


def _compact(value: Column) -> Column:
    return F.regexp_replace(value, "[ -]", "")


def _mod97(value: Column) -> Column:
    """The remainder of an IBAN's digits: first four characters last, letters as 10 to 35."""
    text = _compact(value)
    turned = F.concat(F.substring(text, 5, 99), F.substring(text, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    digits = F.length(_compact(value))
    return (digits.between(16, 19) if kind == "card" else digits.between(13, 15)) & F.call_function("luhn_check", _compact(value))


def _edges(gaps: Column, edge: Callable[[Column], Column]) -> Column:
    """The ``edge`` of each text between matches; one that only joins a list has that of the text before it."""

    def add_gap(out: Column, gap: Column) -> Column:
        return F.array_append(out, F.when(gap.rlike(_JOINT), F.element_at(out, -1)).otherwise(edge(gap)))

    def add_run(runs: Column, first: Column) -> Column:
        last = F.element_at(F.element_at(runs, -1), -1)
        return F.array_append(runs, F.aggregate(F.slice(gaps, first + 1, F.lit(RUN)), F.array(last), add_gap))

    firsts = F.sequence(F.lit(0), F.size(gaps) - 1, F.lit(RUN))
    # Every run begins with the last edge of the run before.
    return F.aggregate(firsts, F.array(F.array(F.lit(""))), add_run, lambda runs: F.flatten(F.transform(F.slice(runs, 2, F.size(runs)), lambda r: F.slice(r, 2, RUN))))


def _near(gaps: Column) -> Column:
    """For each match the 40 characters before it and those after it, or around the list that it stands in."""
    before = _edges(gaps, lambda gap: F.right(gap, F.lit(40)))
    # The array of one makes the turned texts a variable, so that they are turned once.
    after = F.get(F.transform(F.array(F.reverse(gaps)), lambda turned: F.reverse(_edges(turned, lambda gap: F.left(gap, F.lit(40))))), F.lit(0))
    return F.zip_with(F.slice(before, 1, F.size(gaps) - 1), F.slice(after, 2, F.size(gaps)), lambda a, b: F.concat(a, F.lit(" "), b))


def _located(found: Column, gaps: Column) -> Column:
    """Each match with its place, from the texts between matches: struct<start, end, value, near>.

    Places are summed up within runs of ``RUN`` matches, then over the runs,
    so that the work stays in proportion to very many matches in one text.
    """
    places = "array<struct<start:bigint,end:bigint,value:string>>"

    def begin(items: str) -> Column:
        return F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(items).alias("out"))

    def placed(x: Column, first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), last.alias("end"), x["value"].alias("value"))

    def add_match(state: Column, i: Column) -> Column:
        value, gap = F.get(found, i), F.get(gaps, i)
        first = state["at"] + F.length(gap)
        last = first + F.length(value)
        item = F.struct(first.alias("start"), last.alias("end"), value.alias("value"))
        return F.struct(last.alias("at"), F.array_append(state["out"], item).alias("out"))

    def run(first: Column) -> Column:
        return F.aggregate(F.sequence(first, F.least(first + RUN, F.size(found)) - 1), begin(places), add_match)

    def add_run(state: Column, part: Column) -> Column:
        moved = F.transform(part["out"], lambda x: placed(x, x["start"] + state["at"], x["end"] + state["at"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.array_append(state["out"], moved).alias("out"))

    runs = F.transform(F.sequence(F.lit(0), F.size(found) - 1, F.lit(RUN)), run)
    all_placed = F.flatten(F.aggregate(runs, begin(f"array<{places}>"), add_run, lambda s: s["out"]))
    return F.when(F.size(found) > 0, F.zip_with(all_placed, _near(gaps), lambda x, near: x.withField("near", near)))


def _spans(kind: str, located: Column) -> Column:
    """Confirmed spans of one kind with their scores, null where nothing was proposed."""
    context = _CONTEXT["card" if kind == "short_card" else kind]

    def span(x: Column) -> Column:
        score = F.lit(_SCORE[kind]) + F.when(x["near"].rlike(context), _CONTEXT_GAIN).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"), F.round(score, 2).alias("score"))

    spans = F.transform(F.filter(located, lambda x: _confirmed(kind, x["value"])), span)
    return spans if kind in BASE_KINDS else F.filter(spans, lambda x: x["score"] >= MIN_SCORE)


def find_spans(df: DataFrame, text: str = "text", output: str = "spans") -> DataFrame:
    """Add the personal data found in each whole text, as an array of spans.

    A span holds ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``value`` and ``score``; spans come by kind in the order of ``KINDS``,
    then by start.  Matches of one kind never overlap; those of different
    kinds may.  A null or empty text has no spans.  Other columns, null keys
    and repeated rows pass through; a column named ``output`` is replaced.
    """
    df = df.drop(output) if output != text else df
    names = df.columns
    whole = F.coalesce(df[text], F.lit(""))
    found = {}
    for kind, pattern in _PATTERNS.items():
        matches = F.regexp_extract_all(whole, F.lit(pattern), F.lit(0))
        found[f"\0{kind}"] = F.when(F.contains(whole, F.lit(_NEEDS[kind])), matches) if kind in _NEEDS else matches
    df = df.withColumns(found)
    # A column of their own: inside the sums they would be split anew for every match.
    df = df.withColumns({f"\0{k} gaps": F.when(F.size(df[f"\0{k}"]) > 0, F.split(whole, p, -1)) for k, p in _PATTERNS.items()})
    df = df.withColumns({f"\0{k}": _located(df[f"\0{k}"], df[f"\0{k} gaps"]) for k in _PATTERNS})
    none = F.array().cast(f"array<{_SPAN}>")
    parts = [F.coalesce(_spans(k, df["\0" + ("card" if k == "short_card" else k)]), none) for k in KINDS]
    return df.select(*[df[c] for c in names], F.concat(*parts).alias(output))


def mask(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span in the text by its kind in brackets, such as ``[email]``.

    Where spans overlap, the one that starts first names the mask and the
    whole stretch goes.  Texts without spans, nulls included, stay as they are.
    """
    names = df.columns
    by_start = F.array_sort(df[spans], lambda a, b: F.when(a["start"] != b["start"], F.sign(a["start"] - b["start"]).cast("int")).otherwise(F.sign(b["end"] - a["end"]).cast("int")))
    df = df.withColumn("\0ordered", by_start)
    whole, ordered = df[text], df["\0ordered"]

    def mask_span(state: Column, x: Column) -> Column:
        # The text up to the span; overlapping spans have none and no tag of their own.
        before = F.left(state["rest"], F.greatest(x["start"] - state["at"], F.lit(0)).cast("int"))
        tag = F.when(x["start"] >= state["at"], F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise("")
        to = F.greatest(state["at"], x["end"])
        rest = F.substr(state["rest"], (to - state["at"] + 1).cast("int"))
        return F.struct(to.alias("at"), rest.alias("rest"), F.concat(state["out"], before, tag).alias("out"))

    def mask_run(state: Column, run: Column) -> Column:
        # Only the stretch of text that a run of spans covers is cut up span by span.
        to = F.greatest(state["at"], F.array_max(F.transform(run, lambda x: x["end"])))
        stretch = F.substr(whole, (state["at"] + 1).cast("int"), (to - state["at"]).cast("int"))
        begin = F.struct(state["at"].alias("at"), stretch.alias("rest"), F.lit("").alias("out"))
        return F.struct(to.alias("at"), F.array_append(state["out"], F.aggregate(run, begin, mask_span, lambda s: s["out"])).alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substr(whole, (state["at"] + 1).cast("int")))

    runs = F.transform(F.sequence(F.lit(0), F.size(ordered) - 1, F.lit(RUN)), lambda i: F.slice(ordered, i + 1, F.lit(RUN)))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.when(F.size(ordered) > 0, F.aggregate(runs, start, mask_run, finish)).otherwise(whole)
    return df.select(*[masked.alias(c) if c == text else df[c] for c in names])


def _is(kind: str) -> Callable[[Column], Column]:
    return lambda x: x == kind


def span_digests(df: DataFrame, spans: str = "spans") -> list[Column]:
    """Counts per base kind and the spans as text: n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    def listed(items: Column) -> Column:
        return F.concat_ws(",", F.transform(items, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))

    base = F.filter(df[spans], lambda x: x["kind"].isin(*BASE_KINDS))
    kinds = F.transform(df[spans], lambda x: x["kind"])
    counts = [F.size(F.filter(kinds, _is(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return [*counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(df[spans]).alias("spans")]
