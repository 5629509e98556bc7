"""Loading files by and by: nothing is lost, nothing is cut, and stored results follow the history."""

import os
import tempfile

import pytest
from gridledger.plans import  delivery, exports, history, models, revenue
from gridledger.schemas import HISTORY_TABLES, columns, current_schema, history_schema
from gridledger.sinks.export import export_folder, read_typed_export, write_single_csv
from gridledger.sinks.tables import read_current

HEADER = '"id";"productid";"pricecomponentid";"productcomponent";"price";"unit";"valid_from";"valid_until";"modificationdate"'
GOOD = '{};1000;1;"baseprice";12.5;"€/year";"2019-01-01";"9999-12-31";"2020-01-01"'


def typed(spark, entity, rows):
    """Made-up history rows from dictionaries; missing columns are null."""
    schema = history_schema(entity)
    text = spark.createDataFrame(
        [tuple(r.get(n) for n in schema.names) for r in rows], ", ".join(f"{n} string" for n in schema.names)
    )
    return text.select(*(text[f.name].cast(f.dataType).alias(f.name) for f in schema.fields))


def put(frame, folder, name):
    frame.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def deliver(spark, rows_of_files):
    """A data folder with an empty price history and the given made-up price files."""
    folder = tempfile.mkdtemp(prefix="gridledger-delivery-")
    put(typed(spark, "prices", []), folder, "price_snapshots")
    lines = [(f, k + 1, line) for f, rows in rows_of_files.items() for k, line in enumerate([HEADER, *rows])]
    put(spark.createDataFrame(lines, "file_name string, line_no int, line string"), folder, "snapshot_lines")
    return folder


def contract(id_, modified, file_day, **more):
    return {"id": str(id_), "modificationdate": modified, "source_file": f"{file_day}220000_contracts.csv", **more}


def test_late_file_corrects_replay_and_merge(spark, warehouse):
    folder = tempfile.mkdtemp(prefix="gridledger-late-")
    rows = [contract(1, "2020-11-01", "20201201"), contract(2, "2020-12-05", "20210101")]
    put(typed(spark, "contracts", rows), folder, "contract_snapshots")
    sizes = lambda: [r.current_rows for r in sorted(history.incremental_latest_replay(spark, folder, warehouse).collect())]
    merged = lambda: sorted(r.id for r in history.merge_snapshot_into_current(spark, folder, warehouse=warehouse).collect())
    assert sizes() == [1, 2] and merged() == [1, 2]
    put(typed(spark, "contracts", [contract(3, "2020-11-02", "20201201")]), folder, "contract_snapshots")
    assert sizes() == [2, 3] and merged() == [1, 2, 3]


def test_replay_keeps_each_load_apart(spark, tmp_path):
    rows = [contract(1, "2020-11-01", "20201201"), contract(2, "2020-12-05", "20210101"), contract(1, "2020-11-01", "20210101")]
    put(typed(spark, "contracts", rows), str(tmp_path / "data"), "contract_snapshots")
    sizes = history.incremental_latest_replay(spark, str(tmp_path / "data"), str(tmp_path / "tables")).collect()
    assert [r.current_rows for r in sorted(sizes)] == [1, 2]
    kept = (tmp_path / "tables").glob("replay/contracts/*/loads/*/snapshot_date=*")
    assert sorted(p.name for p in kept) == ["snapshot_date=2020-12-01", "snapshot_date=2021-01-01"]


def test_very_large_price_does_not_stop_the_report(spark):
    folder = tempfile.mkdtemp(prefix="gridledger-price-")
    more = {"createdat": "2020-11-01", "usage": "2", "productid": "1", "energy": "gas"}
    put(typed(spark, "contracts", [contract(1, "2020-11-01", "20201201", **more)]), folder, "contract_snapshots")
    product = {"id": "1", "energy": "gas", "productname": "A", "modificationdate": "2020-01-01", "source_file": "20201201_products.csv"}
    put(typed(spark, "products", [product]), folder, "product_snapshots")
    price = {"productid": "1", "valid_until": "9999-12-31", "modificationdate": "2020-01-01", "source_file": "20201201_prices.csv"}
    prices = [{**price, "id": "1", "productcomponent": "baseprice", "price": "9" * 28}, {**price, "id": "2", "productcomponent": "workingprice", "price": "1"}]
    put(typed(spark, "prices", prices), folder, "price_snapshots")
    assert [r.revenue for r in revenue.revenue_by_product_day(spark, folder).collect()] == [pytest.approx(1e28)]


def test_export_keeps_line_breaks_and_types(spark, warehouse):
    folder = tempfile.mkdtemp(prefix="gridledger-export-")
    rows = [contract(1, "2020-11-01", "20201201", city="A\nB, \"C\"", usage="7"), contract(2, "2020-11-01", "20201201")]
    put(typed(spark, "contracts", rows), folder, "contract_snapshots")
    assert [r.city for r in exports.export_current_contracts(spark, folder, warehouse).collect()] == ['A\nB, "C"', None]
    table = typed(spark, "contracts", rows).drop("source_file")
    path = write_single_csv(table, export_folder(warehouse, "typed"), "contracts")
    assert sorted(read_typed_export(spark, path, current_schema("contracts")).collect()) == sorted(table.collect())


def test_reasons_lose_all_white_space_around_them(spark):
    folder = tempfile.mkdtemp(prefix="gridledger-reason-")
    more = {"status": "cancelled", "fillingdatecancellation": "2020-11-05"}
    rows = [contract(k, "2020-11-01", "20201201", cancellationreason=text, **more) for k, text in enumerate(["moved", "\tmoved \n"])]
    put(typed(spark, "contracts", rows), folder, "contract_snapshots")
    assert [(r.reason, r.contracts) for r in delivery.cancellations_by_reason_month(spark, folder).collect()] == [("moved", 2)]


def delivered_day(spark, folder, day, names):
    """Puts a made-up day into ``snapshot_lines``: one products file, with names by id; prices and contracts without rows."""
    day = day.replace("-", "")
    rows = [f'{k};"energy";"{name}";"gas";"universal";0;"2020-01-0{k}"' for k, name in names.items()]
    header = "id;productcode;productname;energy;consumptiontype;deleted;modificationdate"
    lines = [(f"{day}220000_products.csv", n, line) for n, line in enumerate([header, *rows], 1)]
    lines += [(f"{day}220000_{e}.csv", 1, ";".join(columns(e))) for e in ("prices", "contracts")]
    rows = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows.write.mode("overwrite").parquet(os.path.join(folder, "snapshot_lines.parquet"))


def current_names(spark, warehouse):
    found = read_current(spark, f"{warehouse}/current/products", current_schema("products")).collect()
    return sorted((r.id, r.productname) for r in found)


@pytest.fixture()
def empty_histories(spark):
    folder = tempfile.mkdtemp(prefix="gridledger-empty-")
    for entity, name in HISTORY_TABLES.items():
        put(typed(spark, entity, []), folder, name)
    return folder


def test_models_without_rows(spark, empty_histories):
    assert models.cancellation_risk_model(spark, empty_histories).collect() == []
    assert models.usage_imputation_model(spark, empty_histories).collect() == []
