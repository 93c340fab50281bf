"""Report bundle, console KPI set and raw CSV export."""

from __future__ import annotations

import datetime as dt
import json

from oracle import compare
from starmart.operators import kpis
from starmart.operators.wide import sales_wide
from starmart.plans.delivery import export_raw_star, kpi_console, report_bundle
from starmart.plans.warehouse import store_sales_wide
from starmart.sources.star import read_star

SECTIONS = ["executive_summary", "monthly_trend", "annual_comparison", "top_products", "top_sellers",
            "top_customers", "sales_by_region", "sales_by_category", "sales_by_segment"]


def test_report_bundle_sections_and_stamps(spark, data_dir, scratch):
    wide = sales_wide(read_star(spark, f"{data_dir}/odd"))
    store_sales_wide(wide, f"{scratch}/wide")
    first = report_bundle(spark, f"{scratch}/wide", f"{scratch}/out", now=dt.datetime(2026, 3, 1, 9, 5))
    rows = [tuple(r) for r in first.collect()]
    assert [r[1] for r in rows] == SECTIONS and [r[0] for r in rows] == list(range(1, 10))
    direct = {"executive_summary": kpis.executive_summary(kpis.headline_kpis(wide)),
              "monthly_trend": kpis.monthly_trend(wide), "top_products": kpis.top_products(wide, 10),
              "sales_by_region": kpis.sales_by_region(wide), "sales_by_segment": kpis.sales_by_segment(wide)}
    counts = {r[1]: r[2] for r in rows}
    for name, df in direct.items():
        written = spark.read.parquet(f"{scratch}/out/20260301_0905/{name}")
        assert counts[name] == written.count() == df.count()
        ok, msg = compare(sorted(written.collect()), sorted(df.collect()))
        assert ok, (name, msg)
    report_bundle(spark, f"{scratch}/wide", f"{scratch}/out", now=dt.datetime(2026, 3, 1, 10, 0))
    assert spark.read.parquet(f"{scratch}/out/20260301_0905/top_sellers").count() == counts["top_sellers"]
    assert spark.read.parquet(f"{scratch}/out/20260301_1000/top_sellers").count() == counts["top_sellers"]


def test_kpi_console_sections(spark, data_dir):
    wide = sales_wide(read_star(spark, f"{data_dir}/sf0.001"))
    rows = kpi_console(wide).collect()
    sections = {}
    for r in rows:
        sections.setdefault((r["position"], r["section"]), []).append(json.loads(r["row"]))
    names = [name for _, name in sorted(sections)]
    assert names == ["headline_kpis", "annual_comparison", "top_products", "top_sellers", "top_customers",
                     "sales_by_region", "sales_by_category", "sales_by_segment"]
    assert len(sections[(3, "top_products")]) == min(5, kpis.top_products(wide, 50).count())
    (headline,) = sections[(1, "headline_kpis")]
    assert headline["transactions"] == wide.count()


def test_export_raw_star_headers_and_rows(spark, data_dir, scratch):
    star = read_star(spark, f"{data_dir}/sf0.001")
    tables = {"dim_customer": star.customers, "dim_product": star.products, "dim_seller": star.sellers,
              "dim_date": star.dates, "fact_sales": star.sales}
    got = {r["table_name"]: (r["header"], r["data_rows"]) for r in export_raw_star(tables, scratch).collect()}
    assert got["fact_sales"][0] == ("VentaID,TiempoID,ClienteID,ProductoID,VendedorID,Cantidad,"
                                    "PrecioUnitario,Descuento,CostoTotal,IngresoTotal,Ganancia")
    assert got["dim_date"][0].startswith("TiempoID,Fecha,Anio,Trimestre,Mes,NombreMes,Semana")
    assert all(got[name][1] == df.count() for name, df in tables.items())
    booleans = {r[0] for r in spark.read.option("header", "true").csv(f"{scratch}/dim_date")
                .select("EsFinDeSemana").distinct().collect()}
    assert booleans == {"True", "False"}
