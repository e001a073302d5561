"""Parse delivered CSV files that arrive as raw lines (one row per physical line).

Files land as ``(file_name, line_no, line)`` rows.  Each file is parsed on the
executors with column expressions: a line is split at commas outside quoted
sections, doubled quotes are unescaped, and fields are bound to the header's
column names (so any column order works and unknown columns are ignored).
A file with any bad line is rejected as a whole; accepted files yield typed
rows.  A file delivered twice is the same set of ``(file_name, line_no)``
lines and is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.schemas import CLAIMS, INVOICES, MONEY

CLAIMS_PREFIX = "incoming/claims_"
INVOICES_PREFIX = "incoming/invoices_"

# Documented columns of each kind of file, in documented order.
LAYOUTS = {
    "claims": CLAIMS.fieldNames(),
    "invoices": [c for c in INVOICES.fieldNames() if c != "received_at"],
}
AMOUNT_COLUMNS = {
    "claims": ["charges_amount", "benefit_amount"],
    "invoices": ["transaction_value"],
}
DATE_COLUMNS = {"claims": ["date_of_service"], "invoices": ["invoice_date"]}
SCHEMAS = {"claims": CLAIMS, "invoices": INVOICES}

# Each field with the comma before it; the possessive parts never look back, so
# a line costs time in proportion to its length.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A dollar sign before the first digit; commas between all groups of three digits or none.
_WRITTEN_AMOUNT = r"^-?[$]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def kind_of(file_name: Column) -> Column:
    return (F.when(file_name.startswith(CLAIMS_PREFIX), F.lit("claims"))
            .when(file_name.startswith(INVOICES_PREFIX), F.lit("invoices"))
            .otherwise(F.lit("other")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), one trailing CR dropped, with kind."""
    return (lines.dropDuplicates(["file_name", "line_no"])
            .select("file_name", "line_no",
                    F.regexp_replace("line", r"\r\z", "").alias("line"),
                    kind_of(F.col("file_name")).alias("kind")))


def _unquoted_fields(line: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))


def _field(header: Column, fields: Column, name: str) -> Column:
    """The field under header column ``name``; NULL when empty or absent."""
    pos = F.array_position(header, F.lit(name))
    value = F.when(pos > 0, F.element_at(fields, pos.cast("int")))
    return F.when(value != "", value)


def _amount_ok(v: Column) -> Column:
    t = F.trim(v)
    return v.isNull() | (t.rlike(_AMOUNT) & _to_money(v).isNotNull())


def _to_money(v: Column) -> Column:
    """Trimmed text to cents, rounding half away from zero."""
    return F.round(F.trim(v).try_cast("decimal(38,18)"), 2).try_cast(MONEY)


def _date_ok(v: Column) -> Column:
    t = F.trim(v)
    return v.isNull() | (t.rlike(_DATE) & F.try_to_date(t, "yyyy-MM-dd").isNotNull())


def _plain_amount(v: Column) -> Column:
    """An amount without its dollar sign and thousands commas; other text as it is."""
    return F.when(F.trim(v).rlike(_WRITTEN_AMOUNT), F.translate(v, "$,", "")).otherwise(v)


def _iso_date(v: Column) -> Column:
    """mm/dd/yyyy and yyyymmdd as yyyy-mm-dd; other text as it is."""
    american = F.regexp_replace(F.trim(v), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.regexp_replace(american, r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")


def _missing_column(kind: Column, header: Column) -> Column:
    checks = []
    for k, cols in LAYOUTS.items():
        present = F.lit(True)
        for c in cols:
            present = present & F.array_contains(header, F.lit(c))
        checks.append((k, present))
    ok = F.when(kind == checks[0][0], checks[0][1]).otherwise(checks[1][1])
    return header.isNull() | ~ok


def _line_reason(kind: Column, header: Column, fields: Column) -> Column:
    """First rule a data line breaks, or NULL."""
    per_kind = {}
    for k in LAYOUTS:
        amounts = F.lit(True)
        for c in AMOUNT_COLUMNS[k]:
            amounts = amounts & _amount_ok(_field(header, fields, c))
        dates = F.lit(True)
        for c in DATE_COLUMNS[k]:
            dates = dates & _date_ok(_field(header, fields, c))
        per_kind[k] = (F.when(F.size(fields) != F.size(header), F.lit("field_count"))
                       .when(~amounts, F.lit("bad_amount"))
                       .when(~dates, F.lit("bad_date")))
    return F.when(kind == "claims", per_kind["claims"]).otherwise(per_kind["invoices"])


class ParsedLines:
    """The distinct lines of claims and invoices files, parsed once.

    ``headers`` holds each file's header fields; ``checked`` holds every
    non-empty data line with its fields, its file's header and the first
    rule it breaks.  Bad lines, typed rows and per-file status are all
    derived from these two frames, so a loader can persist them and parse
    each line a single time.
    """

    def __init__(self, lines: DataFrame):
        known = distinct_lines(lines).where(F.col("kind") != "other")
        self.known = known
        self.headers = (known.where(F.col("line_no") == 1)
                        .select("file_name", "kind",
                                _unquoted_fields(F.col("line")).alias("header")))
        body = (known.where((F.col("line_no") > 1) & (F.col("line") != ""))
                .select("file_name", "line_no", "kind", "line",
                        _unquoted_fields(F.col("line")).alias("fields")))
        joined = body.join(self.headers.drop("kind"), on="file_name", how="left")
        missing = _missing_column(F.col("kind"), F.col("header"))
        self.checked = joined.select(
            "*", missing.alias("header_missing"),
            F.when(~missing, _line_reason(F.col("kind"), F.col("header"), F.col("fields")))
            .alias("reason"))

    def persist(self) -> "ParsedLines":
        self.headers = self.headers.persist()
        self.checked = self.checked.persist()
        return self

    def unpersist(self) -> None:
        self.headers.unpersist()
        self.checked.unpersist()

    def bad_lines(self) -> DataFrame:
        """Every bad line with the first rule it breaks.

        A header lacking a required column reports line 1 as
        ``missing_column`` and nothing else for that file.
        """
        header_bad = (self.headers.where(_missing_column(F.col("kind"), F.col("header")))
                      .select("file_name", F.lit(1).alias("line_no"),
                              F.lit("missing_column").alias("reason")))
        headerless = (self.checked.where(F.col("header").isNull()).select("file_name")
                      .distinct().select("file_name", F.lit(1).alias("line_no"),
                                         F.lit("missing_column").alias("reason")))
        line_bad = (self.checked.where(F.col("reason").isNotNull())
                    .select("file_name", "line_no", "reason"))
        return header_bad.unionByName(headerless).unionByName(line_bad)

    def typed_rows(self, kind: str) -> DataFrame:
        """Typed rows of every accepted file of ``kind`` with file_name and line_no.

        A file is rejected when any of its lines breaks a rule; the check is
        a window over the file's own lines (a file holds at most a few
        thousand), so no second pass or join is needed.
        """
        mine = self.checked.where(F.col("kind") == kind)
        broken = F.max(F.when(F.col("header_missing") | F.col("reason").isNotNull(),
                              F.lit(1))).over(Window.partitionBy("file_name"))
        parsed = mine.withColumn("_broken", broken).where(F.col("_broken").isNull())
        header, fields = F.col("header"), F.col("fields")
        cols = []
        for f in SCHEMAS[kind].fields:
            if f.name == "received_at":
                continue
            v = _field(header, fields, f.name)
            if f.name in AMOUNT_COLUMNS[kind]:
                v = _to_money(v)
            elif f.name in DATE_COLUMNS[kind]:
                v = F.try_to_date(F.trim(v), "yyyy-MM-dd")
            cols.append(v.cast(f.dataType).alias(f.name))
        return parsed.select(*cols, "file_name", F.col("line_no").cast("int").alias("line_no"))

    def salvaged_rows(self, kind: str) -> DataFrame:
        """Typed rows of every line of ``kind`` that has its header's number of fields.

        Amounts may carry a dollar sign and thousands commas, and dates may be
        mm/dd/yyyy or yyyymmdd.  What still can't be read is NULL and listed in
        ``unreadable`` with its column and text.
        """
        mine = self.checked.where((F.col("kind") == kind) & ~F.col("header_missing")
                                  & (F.size("fields") == F.size("header")))
        cols, unreadable = [], []
        for f in SCHEMAS[kind].fields:
            if f.name == "received_at":
                continue
            raw = v = _field(F.col("header"), F.col("fields"), f.name)
            if f.name in AMOUNT_COLUMNS[kind]:
                readable, v = _amount_ok(_plain_amount(raw)), _to_money(_plain_amount(raw))
            elif f.name in DATE_COLUMNS[kind]:
                readable, v = _date_ok(_iso_date(raw)), F.try_to_date(_iso_date(raw), "yyyy-MM-dd")
            if v is not raw:
                v = F.when(readable, v)
                unreadable.append(F.when(~readable, F.struct(F.lit(f.name).alias("field"), raw.alias("value"))))
            cols.append(v.cast(f.dataType).alias(f.name))
        return mine.select(*cols, "file_name", F.col("line_no").cast("int").alias("line_no"),
                           F.array_compact(F.array(*unreadable)).alias("unreadable"))

    def unbound_lines(self) -> DataFrame:
        """Data lines that can't be bound to a complete header, with the reason and their text."""
        reason = (F.when(F.col("header_missing"), F.lit("missing_column"))
                  .when(F.size("fields") != F.size("header"), F.lit("field_count")))
        return (self.checked.select("file_name", "line_no", reason.alias("reason"), F.col("line").alias("value"))
                .where(F.col("reason").isNotNull()))


def checked_lines(lines: DataFrame) -> DataFrame:
    return ParsedLines(lines).checked


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every bad line of claims and invoices files with the first rule it breaks."""
    return ParsedLines(lines).bad_lines()


def inventory(lines: DataFrame) -> DataFrame:
    """One row per delivered file: kind, deliveries, lines, header layout, acceptance."""
    kind = kind_of(F.col("file_name"))
    deliveries = (lines.groupBy("file_name")
                  .agg(F.count(F.when(F.col("line_no") == 1, F.lit(1))).alias("deliveries")))
    distinct = distinct_lines(lines)
    data = (distinct.groupBy("file_name")
            .agg(F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), F.lit(1)))
                 .alias("data_lines")))
    header = (distinct.where(F.col("line_no") == 1)
              .select("file_name", _unquoted_fields(F.col("line")).alias("header")))
    bad = bad_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_lines"))
    out = (deliveries.join(data, "file_name", "left").join(header, "file_name", "left")
           .join(bad, "file_name", "left")
           .withColumn("kind", kind))
    claims_cols = F.array(*[F.lit(c) for c in LAYOUTS["claims"]])
    invoice_cols = F.array(*[F.lit(c) for c in LAYOUTS["invoices"]])
    # Files of other kinds have no documented columns: every header column
    # of theirs is an extra one.
    documented = F.when(F.col("kind") == "claims", claims_cols).when(
        F.col("kind") == "invoices", invoice_cols).otherwise(F.array().cast("array<string>"))
    bad_n = F.when(F.col("kind") == "other", F.lit(0)).otherwise(
        F.coalesce(F.col("bad_lines"), F.lit(0))).cast("bigint")
    return out.select(
        "file_name", "kind", "deliveries",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        bad_n.alias("bad_lines"),
        F.coalesce(F.col("header") == documented, F.lit(False)).alias("standard_header"),
        F.coalesce(F.size(F.filter(F.col("header"),
                                   lambda h: ~F.array_contains(documented, h))),
                   F.lit(0)).cast("int").alias("extra_columns"),
        ((F.col("kind") != "other") & (bad_n == 0)).alias("accepted"))


def typed_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of every accepted file of ``kind`` with file_name and line_no."""
    prefix = CLAIMS_PREFIX if kind == "claims" else INVOICES_PREFIX
    return ParsedLines(lines.where(F.col("file_name").startswith(prefix))).typed_rows(kind)
