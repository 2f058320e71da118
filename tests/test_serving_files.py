import datetime as dt
import os

from quoteflow.operators import serving as sv
from quoteflow.plans import serving as serving_jobs
from quoteflow.sources import serving as st
from quoteflow.sources import versioned

TICKS = ("seq bigint, stock_code string, market string, stock_name string, ts timestamp_ntz, "
         "trade_date date, price double, change double, change_percent double, volume bigint, "
         "amount double, market_cap double, msg_ts timestamp_ntz")
T0 = dt.datetime(2025, 1, 2, 10, 0)


def _tick(seq, minute, price, volume=10, code="000001"):
    ts = T0 + dt.timedelta(minutes=minute)
    return (seq, code, "sz", "n", ts, ts.date(), price, 0.1, 1.0, volume, 1.0, 1.0, ts)


def _daily(spark, root, rows):
    table = st.SERVING_TABLES["stock_daily_quote"]
    st.upsert(spark, st.table_path(root, table.name), table,
              sv.daily_quote_updates(spark.createDataFrame(rows, TICKS)))
    return sorted(tuple(r) for r in st.read_serving(spark, root, table.name).collect())


def test_daily_quote_upsert_laws(spark, scratch):
    st.create_serving_tables(spark, scratch)
    late, new = _tick(1, 5, 10.0), _tick(2, 9, 11.0)
    after = _daily(spark, scratch, [new, _tick(3, 1, 9.0)])
    assert after == _daily(spark, scratch, [late])           # an older tick never wins
    assert after == _daily(spark, scratch, [new])            # repeating changes nothing
    assert [r[2] for r in after] == [11.0]
    assert _daily(spark, scratch, []) == after                # empty batch
    other = tempfile_root(spark)
    _daily(spark, other, [late])
    assert _daily(spark, other, [new, _tick(3, 1, 9.0)]) == after  # any order, same table


def tempfile_root(spark):
    import tempfile
    root = tempfile.mkdtemp(prefix="case-", dir="/tmp")
    st.create_serving_tables(spark, root)
    return root


def test_company_upsert_keeps_unwritten_columns_and_nulls_overwrite(spark, scratch):
    table = st.SERVING_TABLES["stock_company_info"]
    path = st.table_path(scratch, table.name)
    st.create_table(spark, path, table)
    seeded = spark.createDataFrame(
        [("000001", "old", "sz", "种业", dt.date(2001, 1, 1), T0, T0, 0, 0)],
        table.stored_schema)
    versioned.replace_table(seeded, path)
    decoded = spark.createDataFrame(
        [(5, 0, T0 + dt.timedelta(hours=1), None, "000001", None)],
        "capture_id bigint, rec_no int, snapshot_ts timestamp_ntz, market string, stock_code string, "
        "stock_name string")
    st.upsert(spark, path, table, sv.company_updates(decoded), sv.COMPANY_WRITTEN)
    row = st.read_serving(spark, scratch, table.name).collect()[0]
    assert (row.stock_name, row.market, row.industry, row.listing_date) == (
        None, "unknown", "种业", dt.date(2001, 1, 1))


def test_registered_warehouse_reads_back_the_input(spark, data_root, scratch):
    from quoteflow.schemas import WAREHOUSE_TABLES
    from quoteflow.sources import warehouse as store
    from quoteflow.sources.tables import read_table
    data = f"{data_root}/sf0.001"
    tables = {n: read_table(spark, data, n) for n in WAREHOUSE_TABLES}
    counts = store.register_warehouse(spark, tables, scratch, "wh_readback")
    assert counts.groupBy().sum("row_count").collect()[0][0] == sum(t.count() for t in tables.values())
    again = store.register_warehouse(spark, tables, scratch, "wh_readback")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, counts.collect()))
    for name, df in tables.items():
        back = store.read_warehouse(spark, scratch, name)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        dts = [r.dt for r in df.select("dt").distinct().limit(1).collect()]
        assert store.read_warehouse(spark, scratch, name, dts).count() == df.filter(df.dt.isin(dts)).count()


def test_lookups_read_stored_tables_only(spark, data_root, scratch):
    data_dir, root, no_inputs = f"{data_root}/sf0.001", f"{scratch}/serving", f"{scratch}/no_inputs"
    serving_jobs.upsert_realtime(spark, data_dir, root)
    serving_jobs.upsert_company(spark, data_dir, root)
    serving_jobs.upsert_statistics(spark, data_dir, root)
    for look_up in (serving_jobs.realtime_quotes, serving_jobs.statistics_on_date, serving_jobs.search_company, serving_jobs.stock_list):
        stored = look_up(spark, no_inputs, root=root).collect()
        assert stored and sorted(map(str, stored)) == sorted(map(str, look_up(spark, data_dir).collect()))


def _counted(spark, rows):
    """The rows behind a step that counts how often they are computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf
    return rows.mapInPandas(count, rows.schema), seen


def test_upsert_computes_its_updates_once(spark, scratch):
    st.create_serving_tables(spark, scratch)
    ticks, seen = _counted(spark, spark.createDataFrame([_tick(1, 5, 10.0), _tick(2, 9, 11.0)], TICKS))
    table = st.SERVING_TABLES["stock_daily_quote"]
    st.upsert(spark, st.table_path(scratch, table.name), table, sv.daily_quote_updates(ticks))
    assert st.read_serving(spark, scratch, table.name).count() == 1
    assert seen.value == 2


def test_tables_are_built_from_ticks_decoded_once(spark, scratch, data_root, monkeypatch):
    calls = []
    ticks = serving_jobs.pt.ticks(spark, f"{data_root}/sf0.001")
    counted, seen = _counted(spark, ticks)
    monkeypatch.setattr(serving_jobs.pt, "ticks", lambda *_: calls.append(1) or counted)
    serving_jobs.build_serving_tables(spark, f"{data_root}/sf0.001", scratch)
    assert len(calls) > 1 and seen.value == ticks.count()
