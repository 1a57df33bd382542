"""Repair quarantined sales rows whose amount or country is only written differently, and load them.

The SQL constant states the repaired rows in plain SQL; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.functions.validation import SALES_COUNTRIES
from saltmarsh.operators import sales
from saltmarsh.plans.order_book import job_output
from saltmarsh.sources import sinks
from saltmarsh.sources.sales_files import read_raw_sales

# Full-width forms lie 65,248 above the plain characters; the ideographic space stands apart.
_PLAIN = "".join(map(chr, range(0x21, 0x7F))) + " "
_WIDE = "".join(chr(ord(c) + 65_248) for c in _PLAIN[:-1]) + "　"
_TO_PLAIN = f"'{_WIDE}', '{_PLAIN.replace(chr(39), chr(39) * 2)}'"

QUARANTINE_RELOAD_SQL = f"""
WITH r AS (
  SELECT DISTINCT *, trim(replace(translate(amount, {_TO_PLAIN}), ',', '.'), ' \t\r\n') AS new_amount,
         upper(trim(translate(country, {_TO_PLAIN}), ' \t\r\n')) AS new_country,
         regexp_full_match(trim(amount, ' \t\r\n'), '-?[0-9]+(\\.[0-9]{{1,2}})?')
           AND coalesce(upper(trim(country, ' \t\r\n')) IN {SALES_COUNTRIES}, false) AS was_valid
  FROM shop_orders
)
SELECT source_file, line_no, order_id, customer_id, CAST(new_amount AS DECIMAL(38,2)) AS amount, new_country AS country,
       amount AS original_amount, country AS original_country
FROM r WHERE NOT was_valid AND regexp_full_match(new_amount, '-?[0-9]+(\\.[0-9]{{1,2}})?') AND new_country IN {SALES_COUNTRIES}
"""


def plain_characters(text: Column) -> Column:
    """Full-width characters as plain ones."""
    return F.translate(text, _WIDE, _PLAIN)


def repaired(raw: DataFrame) -> DataFrame:
    """Invalid distinct lines after the repair of amount and country, classified again.

    The unchanged text is kept as ``original_amount`` and ``original_country``. A comma in an amount
    is read as a decimal point, so an amount with thousands separators stays invalid.
    """
    bad = sales.distinct_lines(sales.classify(raw).where("NOT valid")).select(
        "source_file", "line_no", "order_id", "customer_id", F.col("amount").alias("original_amount"), F.col("country").alias("original_country")
    )
    amount = F.replace(plain_characters(F.col("original_amount")), F.lit(","), F.lit("."))
    return sales.classify(bad.select("*", amount.alias("amount"), plain_characters(F.col("original_country")).alias("country")))


def quarantine_reload(spark: SparkSession, root: str, output: str | None = None, raw: DataFrame | None = None) -> DataFrame:
    """Repair quarantined sales rows and add them to the valid ones; returns the rows that were repaired.

    The table ``valid`` under the output folder holds the rows valid as they came (``origin=file``) and the repaired
    ones (``origin=repaired``); ``quarantine`` holds the rest with the reason. Each part is replaced as a
    whole, so another run, or one after a failure, loads nothing twice.
    """
    out = output or job_output(spark, "quarantine_reload", root)
    raw = raw if raw is not None else read_raw_sales(spark, root)
    no_text = F.lit(None).cast("string")
    typed = sales.typed_orders(raw).select("*", no_text.alias("original_amount"), no_text.alias("original_country"))
    lines = repaired(raw).select(*typed.columns[:4], "amount_value", "country_code", *typed.columns[6:], "valid", "reason")
    lines = sinks.write_and_read(spark, lines, f"{out}/checked")
    sinks.write_parquet(typed, f"{out}/valid/origin=file")
    loaded = sinks.write_and_read(spark, lines.where("valid").drop("valid", "reason").toDF(*typed.columns), f"{out}/valid/origin=repaired")
    rest = lines.where("NOT valid").select("source_file", "line_no", "order_id", "customer_id", "original_amount", "original_country", "reason")
    sinks.write_parquet(rest.withColumnsRenamed({"original_amount": "amount", "original_country": "country"}), f"{out}/quarantine")
    return loaded
