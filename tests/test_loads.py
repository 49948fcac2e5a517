"""The hourly loads equal a literal file-by-file replay, in whatever order and grouping files arrive."""

import datetime as dt
import glob
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute_force
from compare import data_dir
from palletwise.operators.merge import HISTORY
from palletwise.plans import loads
from palletwise.plans.loads import LOCATIONS, ORDERS
from palletwise.sources import tables as tb
from palletwise.sources.extracts import LOCATION_FIELDS, ORDER_FIELDS, read_extract, staged_files
from palletwise.sources.store import FactStore

NOW = dt.datetime(2025, 1, 1, 6, 0, 0)
STAMPS = ["last_maintenance_datetime", "dl_ins_dt", "cdw_ins_dt", "cdw_upd_dt"]


def _records(df):
    return [r.asDict() for r in df.collect()]


def _rows(fact, load, values):
    return Counter(map(tuple, fact.select(*load.key, *values).collect()))


def _replayed(fact, values):
    return Counter(f["_key"] + tuple(f[v] for v in values) for f in fact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_load_equals_replay(spark, scale):
    expected = brute_force.replay_order_history(_records(tb.read_table(spark, data_dir(scale), tb.ORDER_EXTRACT)), NOW)
    assert any(f["cdw_upd_dt"] for f in expected)
    assert _rows(loads.load_order_history(spark, data_dir(scale), NOW), ORDERS, ["quantity", *STAMPS]) == _replayed(expected, ["quantity", *STAMPS])


VALUES = ["location_quantity", "qualifier", "status_flag", *STAMPS]


def test_location_load_equals_replay(spark):
    base = data_dir("sf0.001")
    fact, extract = tb.read_table(spark, base, tb.LOCATION_HISTORY), tb.read_table(spark, base, tb.LOCATION_EXTRACT)
    expected = brute_force.replay_location_history(_records(fact), _records(extract), NOW)
    assert _rows(loads.load_location_history(spark, base, NOW), LOCATIONS, VALUES) == _replayed(expected, VALUES)


def test_location_load_keeps_files_before_an_ambiguous_one_and_resumes(spark, tmp_path):
    base, root = data_dir("odd"), f"{tmp_path}/store"
    fact, extract = tb.read_table(spark, base, tb.LOCATION_HISTORY), tb.read_table(spark, base, tb.LOCATION_EXTRACT)
    records, before = _records(extract), None
    files = sorted({r["dl_file_name"] for r in records})
    for k in range(len(files) + 1):
        try:
            expected = brute_force.replay_location_history(_records(fact), [r for r in records if r["dl_file_name"] in files[:k]], NOW)
        except ValueError:
            before = files[:k - 1]
            break
    assert before is not None
    with pytest.raises(ValueError, match=files[len(before)]):
        loads.load_location_history(spark, base, NOW, root=root)
    store = loads.open_store(spark, LOCATIONS, root)
    assert store.applied() == before and _rows(store.read(), LOCATIONS, VALUES) == _replayed(expected, VALUES)

    # the same tables with each key once per file, as a corrected extract would have it
    right = extract.dropDuplicates(["dl_file_name", "hlpnt", "hlcus", "hllot", "hlltx", "hlloc", "hllic"])
    right.write.parquet(f"{tmp_path}/tables/{tb.LOCATION_EXTRACT}.parquet")
    fact.write.parquet(f"{tmp_path}/tables/{tb.LOCATION_HISTORY}.parquet")
    done = loads.load_location_history(spark, f"{tmp_path}/tables", NOW, root=root)
    kept = [r for r in _records(extract) if r["dl_file_name"] in before]
    rest = [r for r in _records(tb.read_table(spark, f"{tmp_path}/tables", tb.LOCATION_EXTRACT)) if r["dl_file_name"] not in before]
    assert _rows(done, LOCATIONS, VALUES) == _replayed(brute_force.replay_location_history(_records(fact), kept + rest, NOW), VALUES)


# Made-up location records: file, key, quantity. The fact holds "held" twice and an empty customer.
HELD = ["held", "held", None]
ARRIVALS = [("f1", "new", 1), ("f1", "twice", 2), ("f1", "twice", 3), ("f2", "held", 4), ("f2", None, 5), ("f3", "new", 6), ("f3", "once", 7),
            ("f4", "held", 8), ("f4", "twice", 9), ("f5", "new", 10), ("f5", None, 11), ("f6", "alone", 12), ("f6", "alone", 13)]


def _location_tables(spark, arrivals=ARRIVALS):
    fields = {"sourcedbms": "S", "hlpnt": 1, "hllot": "L", "hlltx": "X", "hllic": "P", "rrn": 7, "hlcus": 2}
    record = lambda file, key, quantity: dict(fields, hlloc=key or "-", hlqty=quantity, dl_file_name=file, hlmdte=241230, hltime=quantity or 0,
                                              hlcus=2 if key else None)
    kinds = LOCATION_FIELDS | {"sourcedbms": "string", "rrn": "bigint", "dl_ins_dt": "timestamp_ntz", "dl_ins_usr": "string", "dl_file_name": "string"}
    frame = lambda records: spark.createDataFrame([tuple(r.get(k) for k in kinds) for r in records], ", ".join(map(" ".join, kinds.items())))
    fact = loads.location_rows_to_fact(frame([record("", key, 0) for key in HELD])).select(*LOCATIONS.columns)
    return fact, frame([record(*a) for a in arrivals])


@pytest.mark.parametrize("seed", [1, 2])
def test_late_files_give_the_fact_of_the_name_order(spark, tmp_path, seed):
    fact, extract = _location_tables(spark)
    expected = _replayed(brute_force.replay_location_history(_records(fact), _records(extract), NOW), VALUES)
    order = sorted({a[0] for a in ARRIVALS})
    random.Random(seed).shuffle(order)
    store = loads.open_store(spark, LOCATIONS, str(tmp_path), start=fact, parts=4)
    for calls in ([order[0]], order[1:3], order[:4], None):  # a single file, several at once, some again, all the rest
        got = loads.load_files(LOCATIONS, store, extract, NOW, calls)
    assert _rows(got, LOCATIONS, VALUES) == expected, order
    assert sorted(store.applied()) == sorted(order)


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_files_added_one_by_one_give_the_fact_of_the_name_order(spark, tmp_path, seed):
    fact, extract = _location_tables(spark)
    expected = _replayed(brute_force.replay_location_history(_records(fact), _records(extract), NOW), VALUES)
    order = sorted({a[0] for a in ARRIVALS})
    if seed:
        random.Random(seed).shuffle(order)
    store = loads.open_store(spark, LOCATIONS, str(tmp_path), start=fact, parts=4)
    for file in [*order, order[0]]:
        loads.add_file(LOCATIONS, store, extract.where(F.col("dl_file_name") == file), NOW)
    assert _rows(store.read(), LOCATIONS, VALUES) == expected, order
    assert sorted(store.applied()) == sorted(order)


def test_an_added_file_rewrites_no_partition_of_a_larger_fact(spark, tmp_path):
    fact, extract = _location_tables(spark, [("f1", "held", 1), ("f2", "new", 2), ("f3", "held", 3), ("f3", "held", 4), ("f4", "new", 5), ("f4", "new", 6)])
    store = loads.open_store(spark, LOCATIONS, str(tmp_path), start=fact.where("location_id != 'held'").unionByName(fact.limit(1)).unionByName(
        fact.limit(1).withColumn("location_id", F.lit("other"))), parts=4)
    before = store.folders()
    for file in ("f1", "f2"):
        loads.add_file(LOCATIONS, store, extract.where(F.col("dl_file_name") == file), NOW)
    assert store.folders() == before
    assert {r.location_id: r.location_quantity for r in store.read().collect()} == {"held": 1, "new": 2, "other": 0, "-": 0}
    for file in ("f3", "f4"):  # two rows for one fact row, which lies in a partition or beside them
        with pytest.raises(ValueError, match=f"ambiguous merge: {file}"):
            loads.add_file(LOCATIONS, store, extract.where(F.col("dl_file_name") == file), NOW)
    assert store.applied() == ["f1", "f2"]


def test_many_added_order_files_are_merged_a_few_times_only(spark, tmp_path):
    base = data_dir("sf0.001")
    extract = tb.read_table(spark, base, tb.ORDER_EXTRACT)
    store = loads.open_store(spark, ORDERS, str(tmp_path), parts=2)
    files = sorted(r[0] for r in extract.select("dl_file_name").distinct().collect())[:8]
    rewrites = set()
    for file in files:
        loads.add_file(ORDERS, store, extract.where(F.col("dl_file_name") == file), NOW)
        rewrites.add(tuple(store.folders()))
    assert len(rewrites) <= 5
    at_once = loads.load_files(ORDERS, loads.open_store(spark, ORDERS, f"{tmp_path}/at-once"), extract, NOW, files)
    assert _rows(store.read(), ORDERS, ["quantity", *STAMPS]) == _rows(at_once, ORDERS, ["quantity", *STAMPS])


def test_a_late_file_that_makes_a_later_one_ambiguous_is_refused(spark, tmp_path):
    fact, extract = _location_tables(spark, [("f1", "a", 1), ("f2", "a", 2), ("f2", "a", 3)])
    store = loads.open_store(spark, LOCATIONS, str(tmp_path), start=fact)
    before = _rows(loads.load_files(LOCATIONS, store, extract, NOW, ["f2"]), LOCATIONS, VALUES)
    with pytest.raises(ValueError, match="ambiguous merge: f1"):
        loads.load_files(LOCATIONS, store, extract, NOW)
    assert store.applied() == ["f2"] and _rows(store.read(), LOCATIONS, VALUES) == before


def test_a_file_rewrites_only_the_partitions_it_touches(spark, tmp_path):
    extract = tb.read_table(spark, data_dir("sf0.001"), tb.ORDER_EXTRACT)
    store = loads.open_store(spark, ORDERS, str(tmp_path), parts=64)
    files = sorted(r[0] for r in extract.select("dl_file_name").distinct().collect())
    loads.load_files(ORDERS, store, extract, NOW, files[:-1])
    before = set(store.folders())
    contents = {path: open(path, "rb").read() for folder in before for path in glob.glob(f"{folder}/*.parquet")}
    loads.load_files(ORDERS, store, extract, NOW, files[-1:])
    changed = store.touched(loads.order_rows_to_fact(loads.clean_order_rows(extract.filter(F.col("dl_file_name") == files[-1]))))
    assert 0 < len(changed) < 64 and len(before - set(store.folders())) <= len(changed)
    kept = before & set(store.folders())
    assert kept and all(open(path, "rb").read() == data for path, data in contents.items() if path.rsplit("/", 1)[0] in kept)


def test_a_missing_field_reads_as_null(spark, tmp_path):
    extract = tb.read_table(spark, data_dir("sf0.001"), tb.ORDER_EXTRACT)
    file = extract.first().dl_file_name
    extract.drop("hsflg", "hsqty").write.parquet(f"{tmp_path}/{tb.ORDER_EXTRACT}.parquet")
    staged = loads.stage_order_extract_from_tables(spark, str(tmp_path), file, NOW, target=f"{tmp_path}/staging")
    assert staged.where("hsflg is null and hsqty is null and hspnt is not null").count() == extract.where(F.col("dl_file_name") == file).count()
    again = loads.stage_order_extract_from_tables(spark, str(tmp_path), "no such file", NOW, target=f"{tmp_path}/staging")
    assert again.count() == 0 and spark.read.parquet(f"{tmp_path}/staging").count() == 0
    assert staged_files(extract.drop("hsflg"), ORDER_FIELDS, [file]).dtypes == staged_files(
        read_extract(spark, str(tmp_path), tb.ORDER_EXTRACT, ORDER_FIELDS), ORDER_FIELDS, [file]).dtypes


def test_single_file_call_matches_the_stored_load_of_that_file(spark, tmp_path):
    base = data_dir("sf0.001")
    fact, extract = tb.read_table(spark, base, tb.LOCATION_HISTORY), tb.read_table(spark, base, tb.LOCATION_EXTRACT)
    file = sorted(r[0] for r in extract.select("dl_file_name").distinct().collect())[5]
    one = loads.apply_location_file(fact, extract, file, NOW)
    stored = loads.load_location_history(spark, base, NOW, file=file, root=str(tmp_path))
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, stored.select(*one.columns).collect()))


def test_an_upsert_reads_each_table_once(spark, tmp_path):
    fact, extract = _location_tables(spark)
    fact.write.parquet(f"{tmp_path}/fact")
    merged = loads.apply_location_file(spark.read.parquet(f"{tmp_path}/fact"), extract, "f2", NOW)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and plan.count("Join") == 1


def test_ambiguous_file_fails(spark):
    rows = [("S", 1, 2, "L", "X", "A", "P", 7, 5, 241230, 101010, "f1")]
    cols = "sourcedbms string, hlpnt long, hlcus long, hllot string, hlltx string, hlloc string, hllic string, rrn long, hlqty long, hlmdte int, hltime int, dl_file_name string"
    extract = spark.createDataFrame(rows + rows, cols)
    for c, t in [("hlpid", "string"), ("hlref", "string"), ("hltql", "string"), ("hlsts", "string"), ("hlmpgm", "string"),
                 ("dl_ins_dt", "timestamp_ntz"), ("dl_ins_usr", "string")]:
        extract = extract.withColumn(c, F.lit(None).cast(t))
    first = loads.apply_location_file(loads.location_rows_to_fact(extract.limit(0)).select(*loads.LOCATION_FACT_COLUMNS),
                                      extract.limit(1), "f1", NOW)
    with pytest.raises(Exception, match="ambiguous"):
        loads.apply_location_file(first, extract, "f1", NOW).collect()


def test_adding_a_file_reads_no_earlier_one(spark, tmp_path, monkeypatch):
    shape = spark.createDataFrame([], "k int, v int, " + ", ".join(f"{c} {t}" for c, t in HISTORY.items())).schema
    store = FactStore(spark, f"{tmp_path}/fact", shape, ["k"], parts=2)
    store.replace(spark.range(9).selectExpr("int(id) k", "0 v", *[f"cast(null as {t}) {c}" for c, t in HISTORY.items()]))
    now = dt.datetime(2024, 1, 1)
    rows = lambda k, file: spark.createDataFrame([(k, 1, file)], "k int, v int, dl_file_name string")
    store.add(rows(3, "a"), "a", now, "x")
    with monkeypatch.context() as patch:
        patch.setattr(FactStore, "_added", lambda self: pytest.fail("earlier files are read"))
        store.add(rows(9, "b"), "b", now, "x")
    again = FactStore(spark, f"{tmp_path}/fact", shape, ["k"], parts=2)
    assert store.applied() == again.applied() == ["a", "b"]
    for held in (store, again):
        assert sorted((r.k, r.v) for r in held.read().collect()) == [(k, int(k in (3, 9))) for k in range(10)]
