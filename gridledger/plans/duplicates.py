"""Contracts that were entered twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import city_key
from ..operators.linkage import closeness, linked_records

# Pairs are compared if they agree in one of these; each leaves out what may have been entered differently.
BLOCKS = (
    ("usage", "createdat", "productid"),
    ("usage", "startdate", "productid"),
    ("createdat", "startdate", "productid", "city"),
)


def duplicate_contracts(contracts: DataFrame) -> DataFrame:
    """Pairs of ids that are the same contract, judged by all columns but the id, with a score up to 1."""

    def days(name: str):
        a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
        return closeness(a, b, F.abs(F.datediff(a, b)) <= 7)

    usage, city = ([F.col(f"{side}.{name}") for side in "ab"] for name in ("usage", "city"))
    equal = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")).cast("int") for c in ("type", "energy", "productid")]
    fields = {
        # Delivery starts soon after a contract is made, and usage and product go with the kind of contract.
        "dates": (4 * days("createdat") + days("startdate"), 16),
        "amount": (closeness(*usage, F.abs(usage[0] - usage[1]) <= 0.2 * F.greatest(*usage)), 4),
        "place": (closeness(*city, F.levenshtein(*city) <= 2), 4),
        "kind": (4 * equal[0] + 2 * equal[1] + equal[2], 8),
    }
    records = contracts.where("id is not null").withColumn("city", city_key("city"))
    return linked_records(records, BLOCKS, fields)
