"""Price table maintenance."""

from decimal import Decimal

import duckdb

from tests import brute
from weft.operators import catalog as ops
from weft.plans import catalog


def _last_changes(changes, valid):
    last = {}
    for c in changes:
        if not valid(c):
            continue
        key = (c["changed_at"], c["change_id"])
        if c["product"] not in last or key > last[c["product"]][0]:
            last[c["product"]] = (key, c)
    return {p: v[1] for p, v in last.items()}


def test_upsert_and_apply(spark, tables, tmp_path):
    plist = {r["product"]: r["price"] for r in brute.rows(tables, "price_list")}
    changes = brute.rows(tables, "price_changes")
    sets = _last_changes(changes, lambda c: c["action"] == "set" and c["price"] is not None)
    expected = dict(plist)
    expected.update({p: c["price"] for p, c in sets.items()})
    assert {r.product: r.price for r in catalog.catalog_upsert(spark, tables).collect()} == expected
    last = _last_changes(changes, lambda c: c["action"] == "delete" or (c["action"] == "set" and c["price"] is not None))
    applied = dict(plist)
    for p, c in last.items():
        if c["action"] == "delete":
            applied.pop(p, None)
        else:
            applied[p] = c["price"]
    got = catalog.apply_price_changes(spark, tables, out_dir=str(tmp_path / "prices"))
    assert {r.product: r.price for r in got.collect()} == applied


def test_delete_matches_sql(spark, tables):
    con = duckdb.connect()
    for t in ("price_list", "price_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    expected = sorted(con.execute(catalog.CATALOG_DELETE_SQL).fetchall())
    assert sorted(tuple(r) for r in catalog.catalog_delete(spark, tables).collect()) == expected


def test_discount_and_format(spark):
    df = spark.createDataFrame([("peluche", Decimal("10.5")), ("tondeuse", Decimal("250.6")), ("table", Decimal("90")),
                                ("saladier", Decimal("20")), ("casserole", Decimal("35")), ("rien", None)],
                               "product string, price decimal(18,4)")
    got = {r.product: r.price for r in ops.catalog_discount(df, 10, 3).collect()}
    assert got == {"peluche": Decimal("7.6545"), "tondeuse": Decimal("182.6874"), "table": Decimal("65.61"),
                   "saladier": Decimal("14.58"), "casserole": Decimal("25.515"), "rien": None}
    lines = {r.product: r.line for r in ops.catalog_format(df).collect()}
    assert lines["peluche"] == "peluche : 10.5000 euros" and lines["rien"] is None
