"""Jobs whose ids or run stamps are open, checked by their laws and brute-force versions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.jobs import dimensions as jd
from starmart.jobs import reports as jr
from starmart.jobs import sources as jsrc
from starmart.jobs import warehouse as jw
from tests.compare import duck

DIM_SQL = {
    "load_dim_shipper": ("SELECT id AS id_sh, coalesce(company, 'Unknown') AS company FROM carriers",
                         ["id_sh", "company"], True),
    "load_dim_supplier": ("SELECT id, coalesce(company, 'Unknown') FROM providers",
                          ["id_su", "company"], True),
    "load_dim_employee": ("SELECT id, coalesce(first_name || ' ' || last_name, 'Unknown'), "
                          "coalesce(company, 'Unknown') FROM staff", ["id_e", "name", "company"], True),
    "load_dim_product": ("SELECT id, coalesce(standard_cost, 0), coalesce(category, 'Unknown') "
                         "FROM catalog_products", ["id_p", "standard_cost", "category_name"], False),
    "load_dim_local": ("SELECT DISTINCT coalesce(city, 'Unknown'), coalesce(state_province, 'Unknown'), "
                       "coalesce(country_region, 'Unknown') FROM customer_accounts",
                       ["city", "state", "country"], False),
    "load_dim_time": ("SELECT DISTINCT order_date, day(order_date), month(order_date), year(order_date), "
                      "CAST(strftime(order_date, '%U') AS INT), quarter(order_date), "
                      "CAST(isodow(order_date) - 1 AS VARCHAR) FROM sales_orders WHERE order_date IS NOT NULL",
                      ["date", "day", "month", "year", "week", "quarter", "weekday"], False),
}


def _norm(row):
    return tuple(float(v) if hasattr(v, "as_tuple") else v for v in row)


@pytest.mark.parametrize("job", sorted(DIM_SQL))
def test_loaded_dimension(spark, small_dir, job):
    sql, cols, unknown = DIM_SQL[job]
    rows = getattr(jd, job)(spark, small_dir).collect()
    members = [r for r in rows if r["id"] != -1]
    assert Counter(_norm(tuple(r[c] for c in cols)) for r in members) == \
        Counter(_norm(r) for r in duck(small_dir).sql(sql).fetchall())
    ids = [r["id"] for r in members]
    assert len(set(ids)) == len(ids) and min(ids) > 0
    assert len({r["last_update"] for r in members}) == 1
    assert (len(rows) - len(members)) == (1 if unknown else 0)


@pytest.mark.parametrize("job,key,attrs", [
    ("refresh_dim_supplier", "id_su", ["company"]),
    ("refresh_dim_employee", "id_e", ["name", "company"]),
    ("refresh_dim_product", "id_p", ["standard_cost", "category_name"]),
])
def test_refreshed_dimension_laws(spark, small_dir, job, key, attrs):
    dim = getattr(jw, job)(spark, small_dir).collect()
    ids = [r["id"] for r in dim]
    assert len(set(ids)) == len(ids)
    stamps = sorted({r["last_update"] for r in dim if r["id"] != -1})
    assert len(stamps) <= 2
    if len(stamps) == 2:
        first = max(r["id"] for r in dim if r["last_update"] == stamps[0])
        assert all(r["id"] > first for r in dim if r["last_update"] == stamps[1])
    # No two consecutive versions of a key carry the same values.
    by_key = {}
    for r in sorted(dim, key=lambda r: r["id"]):
        by_key.setdefault(r[key], []).append(tuple(r[a] for a in attrs))
    for versions in by_key.values():
        assert all(a != b for a, b in zip(versions, versions[1:]))


def test_current_versions_carry_new_source_values(spark, small_dir):
    cur = {r["id_p"]: r for r in jw.current_dimension_versions(spark, small_dir).collect()}
    new = duck(small_dir).sql("""
        WITH ch AS (SELECT entity_id, op, standard_cost, category FROM (SELECT DISTINCT * FROM master_changes)
                    WHERE entity = 'product'
                    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY change_seq DESC) = 1)
        SELECT coalesce(p.id, ch.entity_id) AS id,
               coalesce(CASE WHEN ch.op = 'upsert' THEN ch.standard_cost ELSE p.standard_cost END, 0),
               coalesce(CASE WHEN ch.op = 'upsert' THEN ch.category ELSE p.category END, 'Unknown')
        FROM catalog_products p FULL OUTER JOIN ch ON p.id = ch.entity_id
        WHERE ch.op IS NULL OR ch.op = 'upsert'""").fetchall()
    for pid, cost, cat in new:
        assert (float(cur[pid]["standard_cost"]), cur[pid]["category_name"]) == (float(cost), cat)


def test_validity_ranges_chain(spark, small_dir):
    rows = jw.dimension_validity_ranges(spark, small_dir).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["id_p"], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["version_no"])
        assert [v["version_no"] for v in versions] == list(range(1, len(versions) + 1))
        assert [v["is_current"] for v in versions] == [False] * (len(versions) - 1) + [True]
        assert versions[-1]["valid_to"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]


def test_surrogate_keys_follow_change_order(spark, small_dir):
    rows = sorted(jw.surrogate_keys(spark, small_dir).collect(), key=lambda r: r["change_seq"])
    stored = duck(small_dir).sql("SELECT count(*) FROM catalog_products").fetchall()[0][0]
    upserts = duck(small_dir).sql("SELECT count(DISTINCT change_seq) FROM master_changes "
                                  "WHERE entity = 'product' AND op = 'upsert'").fetchall()[0][0]
    assert len(rows) == upserts
    ids = [r["id"] for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] > stored


@pytest.mark.parametrize("entity", ["supplier", "employee", "product"])
def test_rekey_points_at_newest_version(spark, small_dir, entity):
    rows = getattr(jw, f"rekey_{entity}")(spark, small_dir).collect()
    dim = getattr(jw, f"refresh_dim_{entity}")(spark, small_dir).collect()
    key = {"supplier": "id_su", "employee": "id_e", "product": "id_p"}[entity]
    newest = {}
    for r in dim:
        newest[r[key]] = max(newest.get(r[key], r["id"]), r["id"])
    facts = duck(small_dir).sql("SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)").fetchall()[0][0]
    assert 0 < len(rows) <= facts
    for r in rows:
        assert r[f"{entity}_key"] == newest[r[f"{entity}_id"]]


def test_resolve_latest_keys_are_newest(spark, small_dir):
    rows = jw.resolve_latest_keys(spark, small_dir).collect()
    assert rows
    dims = {e: getattr(jw, f"refresh_dim_{e}")(spark, small_dir).collect()
            for e in ("supplier", "shipper", "employee", "product")}
    keys = {"supplier": "id_su", "shipper": "id_sh", "employee": "id_e", "product": "id_p"}
    for e, dim in dims.items():
        newest = {}
        for r in dim:
            newest[r[keys[e]]] = max(newest.get(r[keys[e]], r["id"]), r["id"])
        for r in rows:
            assert r[f"{e}_key"] == newest[r[f"{e}_id"]]


def test_approximate_reports_within_bounds(spark, small_dir):
    con = duck(small_dir)
    from starmart.jobs.facts import resolved_lines_sql
    exact = dict(con.sql(f"WITH {resolved_lines_sql()} SELECT country, count(DISTINCT customer_id) "
                         "FROM facts GROUP BY 1").fetchall())
    est = {r["country"]: r["customers_estimate"]
           for r in jr.approx_distinct_customers_by_country(spark, small_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.1 * exact[c] for c in exact)

    counts = dict(con.sql(f"WITH {resolved_lines_sql()} SELECT product_id, count(*) FROM facts "
                          "GROUP BY 1").fetchall())
    n = sum(counts.values())
    top = {r["product_id"]: r["lines_estimate"] for r in jr.approx_top_products(spark, small_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(top)
    assert all(counts[p] >= 0.009 * n and abs(top[p] - counts[p]) <= 0.001 * n for p in top)

    days = {}
    for _, sid, d in con.sql(f"""WITH {resolved_lines_sql()}
            SELECT DISTINCT f.order_id, f.shipper_id, f.preparation_time FROM facts f
            JOIN sales_orders o ON o.id = f.order_id WHERE o.shipped_date IS NOT NULL""").fetchall():
        days.setdefault(sid, []).append(d)
    for r in jr.approx_preparation_time_quantiles(spark, small_dir).collect():
        values = sorted(days[r["shipper_id"]])
        assert r["orders"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            lo, hi = values.index(v) + 1, len(values) - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_collated_locations_law(spark, small_dir):
    rows = jsrc.collated_locations(spark, small_dir)
    keyed = rows.select(*[F.collate(F.col(c), "UNICODE_CI_AI_RTRIM").alias(c)
                          for c in ("city", "state", "country")])
    assert keyed.distinct().count() == rows.count()
    customers = duck(small_dir).sql("SELECT count(*) FROM customer_accounts").fetchall()[0][0]
    assert rows.agg(F.sum("customers")).first()[0] == customers


def test_sql_functions_agree_with_jobs(spark, small_dir):
    from starmart.jobs import facts as jf
    got = {r["line_id"]: r for r in jsrc.sql_functions(spark, small_dir).collect()}
    totals = {r["order_id"]: r["total_price"] for r in jf.order_total_price(spark, small_dir).collect()}
    suppliers = {r["line_id"]: r["supplier_id"] for r in jf.resolve_supplier(spark, small_dir).collect()}
    prep = {r["order_id"]: r["preparation_time"] for r in jf.preparation_time(spark, small_dir).collect()}
    assert got
    for line, r in got.items():
        assert r["total_price"] == totals[r["order_id"]]
        assert r["supplier_id"] == suppliers[line]
        assert r["preparation_time"] == prep[r["order_id"]]
