"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as built-in Spark functions. The patterns' possessive
quantifiers and look-behinds keep them linear on long texts without changing
what they match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before and after a span in which context words count.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_STEP = 0.3
# Spans that are gathered in one array before arrays are joined.
BLOCK = 256
BYTE_VALUE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""
    doubled = F.translate(digits, "0123456789", "0246813579")
    length = F.length(digits)
    value = lambda place: F.when((length - place) % 2 == 1, F.substring(doubled, place, F.lit(1))).otherwise(
        F.substring(digits, place, F.lit(1))
    )
    return _sum(F.transform(F.sequence(F.lit(1), length), lambda place: value(place).cast("int"))) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number has remainder 1 by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    number = F.transform(
        F.regexp_extract_all(moved, F.lit("."), F.lit(0)),
        lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55),
    )
    return (
        F.aggregate(
            number, F.lit(0), lambda rest, n: F.when(n < 10, rest * 10 + n).otherwise(rest * 100 + n) % 97
        )
        == 1
    )


ACCOUNT = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
# An account number's country and check digits, and its least length.
ACCOUNT_HEAD, SHORTEST_ACCOUNT = 4, 12


def account_in(ahead: Column) -> Column:
    """The longest valid account number that a text starts with, or an empty string.

    Words and numbers after it may look like more of its groups.
    """
    groups = F.split(F.regexp_extract(ahead, f"^{ACCOUNT}", 0), " ")
    starts = F.transform(
        F.sequence(F.size(groups), F.lit(1)), lambda n: F.array_join(F.slice(groups, F.lit(1), n), " ")
    )
    bare = lambda start: F.replace(start, F.lit(" "), F.lit(""))
    valid = F.filter(starts, lambda s: (F.length(bare(s)) >= SHORTEST_ACCOUNT) & passes_mod97(bare(s)))
    return F.coalesce(F.get(valid, F.lit(0)), F.lit(""))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``needs`` is a literal or pattern cheap to test, ``score`` counts without context.

    ``confirmed`` tells whether a match counts. If the pattern only takes the
    ``head`` characters that a span starts with, its group 1 holds these and
    what follows, and ``confirmed`` gives the span's text, or an empty one.
    """

    name: str
    needs: Callable[[Column], Column]
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    head: int = 0


KINDS = (
    Kind(
        "email",
        lambda text: text.contains("@"),
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.6,
        "mail|contact|write|reply",
    ),
    Kind(
        "ip",
        lambda text: text.contains("."),
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: match.rlike(rf"^(?:{BYTE_VALUE}(?:\.|$)){{4}}$"),
        0.5,
        "address|host|server|login|client|ip",
    ),
    Kind(
        "card",
        lambda text: F.lit(True),
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda match: F.length(_digits(match)).between(13, 19) & passes_luhn(_digits(match)),
        0.6,
        "card|visa|credit|debit|pay|amex|master",
    ),
    Kind(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(9, 15),
        0.5,
        "phone|call|tel|mobile|fax|dial",
    ),
    Kind(
        "iban",
        lambda text: F.lit(True),
        rf"\b(?=({ACCOUNT}(?s:.{{0,{CONTEXT_AFTER}}})))[A-Z]{{2}}[0-9]{{2}}",
        account_in,
        0.6,
        "iban|bank|account|konto|transfer",
        ACCOUNT_HEAD,
    ),
)


def _span(kind: Kind, start: Column, end: Column, before: Column, after: Column) -> Column:
    near = F.concat_ws(" ", F.right(before, F.lit(CONTEXT_BEFORE)), F.left(after, F.lit(CONTEXT_AFTER)))
    bonus = F.when(F.lower(near).rlike(rf"\b(?:{kind.context})"), CONTEXT_STEP).otherwise(0.0)
    return F.struct(
        F.lit(kind.name).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        (F.lit(kind.score) + bonus).alias("score"),
    )


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _let(value: Column, then: Callable[[Column], Column], kind: str) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.aggregate(F.array(value), F.lit(None).cast(kind), lambda _, v: then(v))


def _gather(steps: Column, state: str, start: Column, step: Callable[[Column, Column], Column], spans: str) -> Column:
    """Go through ``steps`` with a running state and gather spans, in time proportional to their number.

    ``step(state, item)`` returns ``struct(state, spans)`` with the spans to add.
    Adding to an array copies it, so spans are gathered in blocks that are joined at the end.
    """
    both = lambda kind: f"struct<state:{state},spans:{kind}>"
    none = lambda kind: F.array().cast(kind)
    pack = lambda state, spans, kind: F.struct(state.alias("state"), spans.alias("spans")).cast(both(kind))

    def add(so_far: Column, item: Column) -> Column:
        grown = lambda new: pack(new["state"], F.concat(so_far["spans"], new["spans"]), spans)
        return _let(step(so_far["state"], item), grown, both(spans))

    def gathered(steps: Column) -> Column:
        def block(so_far: Column, first: Column) -> Column:
            part = F.aggregate(F.slice(steps, first, F.lit(BLOCK)), pack(so_far["state"], none(spans), spans), add)
            grown = lambda new: pack(new["state"], F.concat(so_far["spans"], F.array(new["spans"])), f"array<{spans}>")
            return _let(part, grown, both(f"array<{spans}>"))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK))
        return F.flatten(F.aggregate(firsts, pack(start, none(f"array<{spans}>"), f"array<{spans}>"), block)["spans"])

    return _let(steps, gathered, spans)


def _located(kind: Kind, found: Column, between: Column) -> Column:
    """Spans of the confirmed matches: what lies between matches adds up to their starts, in code points."""
    steps = F.arrays_zip(
        found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("before"), F.slice(between, F.lit(2), F.size(found)).alias("after")
    )

    def place(at: Column, step: Column) -> Column:
        begin = at + F.length(step["before"])
        end = begin + F.length(step["found"])
        span = F.array(_span(kind, begin, end, step["before"], step["after"])).cast(SPANS)
        counts = F.when(kind.confirmed(step["found"]), span).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("state"), counts.alias("spans"))

    return _gather(steps, "int", F.lit(0), place, SPANS)


def _located_ahead(kind: Kind, found: Column, between: Column) -> Column:
    """Like ``_located`` for a kind with a head: candidates may overlap, and the leftmost confirmed ones count."""
    steps = F.transform(
        F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("before")),
        lambda s: F.struct(
            s["found"].alias("ahead"), s["before"].alias("before"), kind.confirmed(s["found"]).alias("own")
        ),
    )

    def place(so_far: Column, step: Column) -> Column:
        begin = so_far["at"] + F.length(step["before"])
        end = begin + F.length(step["own"])
        counts = (end > begin) & (begin >= so_far["free"])
        before = F.right(step["before"], begin - so_far["free"])
        after = F.substring(step["ahead"], F.length(step["own"]) + 1, F.lit(CONTEXT_AFTER))
        span = F.array(_span(kind, begin, end, before, after)).cast(SPANS)
        state = F.struct((begin + kind.head).alias("at"), F.when(counts, end).otherwise(so_far["free"]).alias("free"))
        return F.struct(state.alias("state"), F.when(counts, span).otherwise(F.array().cast(SPANS)).alias("spans"))

    return _gather(steps, "struct<at:int,free:int>", F.struct(F.lit(0).alias("at"), F.lit(0).alias("free")), place, SPANS)


def with_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the column ``spans``: ``kind, start, end, score`` of each piece of personal data.

    Kinds come in the order of ``KINDS``, each by start; places count code
    points from 0, the end exclusive. Within a kind, matches are leftmost and
    do not overlap. A span scores 0.3 more if a word of its kind's context
    stands nearby. Null and empty texts have no spans; every other column and
    row stays as it is, whatever its name.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name != spans]
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    matches = lambda kind: F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    found = [F.when(kind.needs(whole), matches(kind)).otherwise(none) for kind in KINDS]
    packed = docs.select(F.struct(*kept).alias("row"), *(f.alias(k.name) for f, k in zip(found, KINDS, strict=True)))
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    cut = packed.select(
        "*",
        *(
            F.when(F.size(k.name) > 0, F.split(whole, k.pattern, -1)).otherwise(none).alias(f"between_{k.name}")
            for k in KINDS
        ),
    )
    located = [
        F.when(
            F.size(k.name) > 0,
            _located_ahead(k, F.col(k.name), F.col(f"between_{k.name}"))
            if k.head
            else _located(k, F.col(k.name), F.col(f"between_{k.name}")),
        ).otherwise(F.array().cast(SPANS))
        for k in KINDS
    ]
    return cut.select("row", F.concat(*located).alias("found")).select("row.*", F.col("found").alias(spans))


CUTS = "array<struct<start:int,end:int,kind:string>>"


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every piece of personal data in a text by its kind in brackets, as in ``[email]``.

    Overlapping spans become one, named after the first. Null texts stay null;
    all other columns and all rows are kept, whatever their names.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"))
    names = ("start", "end", "kind")
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(*(s[n].alias(n) for n in names))))
    # A last span at the end of all texts closes the one before it.
    closed = F.concat(by_start.cast(CUTS), F.array(F.struct(F.lit(2**31 - 1), F.lit(2**31 - 1), F.lit(""))).cast(CUTS))

    def merge(open_span: Column, s: Column) -> Column:
        overlaps = F.coalesce(open_span["end"] > s["start"], F.lit(False))
        joined = F.struct(open_span["start"], F.greatest(open_span["end"], s["end"]), open_span["kind"]).cast(span)
        done = F.when(overlaps | open_span.isNull(), F.array().cast(CUTS)).otherwise(F.array(open_span).cast(CUTS))
        return F.struct(F.when(overlaps, joined).otherwise(s).alias("state"), done.alias("spans"))

    span = "struct<start:int,end:int,kind:string>"
    cuts = _gather(closed, span, F.lit(None).cast(span), merge, CUTS)
    # Places are found by counting from the start of a string, so long texts are first cut at every BLOCK-th span.
    cut = F.col("cuts")
    begins = lambda i: F.when(i > 1, F.get(cut, i - 2)["end"]).otherwise(0)

    def block(first: Column) -> Column:
        def shown(own: Column) -> Column:
            begin = begins(first)
            part = F.substring("text", begin + 1, F.element_at(own, -1)["end"] - begin)

            def each(piece: Column) -> Column:
                def one(s: Column, i: Column) -> Column:
                    done = F.when(i > 0, F.get(own, i - 1)["end"]).otherwise(begin)
                    return F.concat(F.substring(piece, done - begin + 1, s["start"] - done), F.lit("["), s["kind"], F.lit("]"))

                return F.array_join(F.transform(own, one), "")

            return _let(part, each, "string")

        return _let(F.slice(cut, first, F.lit(BLOCK)), shown, "string")

    blocks = F.transform(F.sequence(F.lit(1), F.size(cut), F.lit(BLOCK)), block)
    rest = F.substring("text", F.element_at(cut, -1)["end"] + 1, F.length("text"))
    clean = F.when(F.size(cut) > 0, F.concat(F.array_join(blocks, ""), rest)).otherwise(F.col("text"))
    found = with_personal_data(packed, "text", "spans").select("row", "text", cuts.alias("cuts"))
    kept = [clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*kept)
