"""Finding credentials in texts, and telling live ones from examples by who holds them.

A real credential belongs to one owner, however often that owner repeats it. A value that turns up
with many owners was copied from some manual. So every candidate's hash is counted over the whole
corpus by distinct repositories and owners. Only built-in functions are used, and only hashes of
the values are written anywhere.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.columns import quote_identifier, unique_column_name
from kerbline.llm.texts import text_or_empty
from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize


class DetectionRule(NamedTuple):
    """A kind of candidate: a match whose value, the ``group`` that ends it, matches ``valid``."""

    kind: str
    pattern: str
    group: int = 0
    valid: str = ""


# Assignments to a secret's name, cloud access key ids, and long lower-case hex numbers.
_SECRET_NAME = "(?i)(password|passwd|secret|token|api_?key)"
BASE_RULES = (
    DetectionRule(
        "assign",
        rf"""{_SECRET_NAME}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        ".{6}",
    ),
    DetectionRule("access", "AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", "[0-9a-f]{24,}"),
)
# Tokens with a vendor's prefix, private keys, and long strings of digits and both cases.
RULES = (
    *BASE_RULES,
    DetectionRule(
        "vendor", "(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}"
    ),
    DetectionRule(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})", 1
    ),
    DetectionRule(
        "random", "[A-Za-z0-9]{32,}", valid="^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
    ),
)
# What people write where a credential is to go.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|redacted|change_?me|^your|x{5}|^(.)\1*+$"
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
REDACTION_MASK = "[REDACTED]"

# A finding belongs to a text, which tells apart rows that repeat an id.
_TEXT_KEY = ["doc_id", "text_hash"]


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "source",
    owner: Column | str | None = None,
    example_owners: int = 3,
    example_repositories: int = 5,
    rules: tuple[DetectionRule, ...] = RULES,
) -> DataFrame:
    """One row per candidate in the whole ``text`` of each ``doc_id``, with a ``verdict``.

    Each rule's matches are leftmost and do not overlap each other. ``start``, ``value_start`` and
    the exclusive ``end`` count code points; ``value_bytes`` locates the value in UTF-8. A value
    that ``owners`` and ``repositories`` both reach the given numbers for is an ``example``. Any
    other is a ``placeholder`` if it reads like one, else ``live``. By default the owner is what
    precedes the repository's first slash.

    A null or empty text has no candidates. A null repository or owner counts as one more, and a
    null ``doc_id`` stays null. Repeated rows give their findings once. Other columns are ignored.
    """
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    held = docs.select("doc_id", text_or_empty("text"), repository, owner)
    matches = materialize(
        _find_matches(held.toDF("doc_id", "text", "repository", "owner"), rules)
    )
    ownership = materialize(
        matches.where("is_candidate")
        .groupBy("value_hash", "owner", "repository")
        .count()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    copied = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(copied, EXAMPLE)
        .when(F.col("is_placeholder"), PLACEHOLDER)
        .otherwise(LIVE)
    )
    found = join_lookup(
        _with_match_offsets(matches), ownership, ["value_hash"], drawn_from=matches
    )
    spans = ("kind", "start", "value_start", "end", "value_bytes")
    counts = ("value_hash", "owners", "repositories")
    return found.select(*_TEXT_KEY, *spans, *counts, verdict.alias("verdict"))


def with_findings(
    docs: DataFrame, findings: DataFrame, name: str = "findings"
) -> DataFrame:
    """Add each row's findings as an array in no order, in place of any column of that name."""
    joined, found = _join_findings(docs, findings)
    return joined.select(*_add_or_replace_column(docs, name, found))


def redact(
    docs: DataFrame, findings: DataFrame, mask: str = REDACTION_MASK
) -> DataFrame:
    """Replace the values of the live findings in ``text``; overlapping ones get one mask.

    Every row and all other columns stay as they are, and so does a null text.
    """
    live = findings.where(F.col("verdict") == LIVE).select(*_TEXT_KEY, "value_bytes.*")
    earlier = Window.partitionBy(_TEXT_KEY).orderBy("start", "end")
    covered = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    joined, found = _join_findings(docs, live.withColumn("covered", covered))

    def masked(data: Column) -> Column:
        def before(value: Column) -> Column:
            start = F.coalesce(value["covered"], F.lit(0))
            return F.substring(data, start + 1, value["start"] - start).cast("string")

        opening = F.filter(
            found, lambda at: at["start"] > F.ifnull(at["covered"], F.lit(-1))
        )
        rest = F.substring(
            data, F.array_max(found["end"]) + 1, F.octet_length(data)
        ).cast("string")
        return F.array_join(
            F.array_append(F.transform(F.sort_array(opening), before), rest), mask
        )

    # Bytes are cut in constant time, and the one-element array has them made only once.
    rewritten = F.transform(F.array(docs["text"].cast("binary")), masked)[0]
    text = F.when(F.size(found) > 0, rewritten).otherwise(docs["text"])
    return joined.select(*_add_or_replace_column(docs, "text", text))


def _find_matches(texts: DataFrame, rules: tuple[DetectionRule, ...]) -> DataFrame:
    """Every match, with the size of the stretch from its rule's previous match to its own end."""

    def of_rule(rule: DetectionRule) -> Column:
        def described(match: Column, number: Column) -> Column:
            stretch = F.concat(match["gap"], match["whole"])
            value = match["value"]
            return F.struct(
                F.lit(rule.kind).alias("kind"),
                number.alias("number"),
                F.length(stretch).alias("stretch_chars"),
                F.octet_length(stretch).alias("stretch_bytes"),
                F.length(match["whole"]).alias("match_chars"),
                F.length(value).alias("value_chars"),
                F.octet_length(value).alias("value_size"),
                F.sha2(value, 256).alias("value_hash"),
                value.rlike(rule.valid).alias("is_candidate"),
                value.rlike(_PLACEHOLDER).alias("is_placeholder"),
            )

        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(
            F.split("text", pattern).alias("gap"),
            F.regexp_extract_all("text", pattern, 0).alias("whole"),
            F.regexp_extract_all("text", pattern, rule.group).alias("value"),
        )
        found = F.transform(
            F.filter(parts, lambda part: part["whole"].isNotNull()), described
        )
        return F.when(F.rlike("text", pattern), found).otherwise(F.array())

    found = F.inline(F.concat(*map(of_rule, rules)))
    keyed = texts.withColumn("text_hash", F.xxhash64("text"))
    return keyed.select(*_TEXT_KEY, "repository", "owner", found)


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    """The candidates with their positions: running sums, which stay linear in the longest text."""
    so_far = Window.partitionBy(*_TEXT_KEY, "kind").orderBy("number")
    end, end_byte = (
        F.sum(size).over(so_far) for size in ("stretch_chars", "stretch_bytes")
    )
    value_bytes = F.struct(
        (end_byte - F.col("value_size")).alias("start"), end_byte.alias("end")
    )
    positions = {
        "start": end - F.col("match_chars"),
        "value_start": end - F.col("value_chars"),
        "end": end,
        "value_bytes": value_bytes,
    }
    once = matches.drop("repository", "owner").distinct()
    return once.withColumns(positions).where("is_candidate")


def _join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, Column]:
    """The hash is taken first, so that texts are shuffled only if they are used afterwards."""
    details = [name for name in findings.columns if name not in _TEXT_KEY]
    per_text = findings.groupBy(_TEXT_KEY).agg(
        F.collect_list(F.struct(*details)).alias("found")
    )
    text_hash = unique_column_name(docs, "own_text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64(text_or_empty("text")))
    same_id = docs["doc_id"].eqNullSafe(per_text["doc_id"])
    same_text = hashed[text_hash] == per_text["text_hash"]
    joined = hashed.join(per_text.hint("shuffle_hash"), same_id & same_text, "left")
    return joined, F.coalesce(per_text["found"], F.array())


def _add_or_replace_column(docs: DataFrame, name: str, value: Column) -> list[Column]:
    columns = {own: docs[quote_identifier(own)] for own in docs.columns}
    return list((columns | {name: value.alias(name)}).values())
