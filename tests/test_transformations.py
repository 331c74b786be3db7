"""Transformations planted in a small table come out, with their exceptions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tablediff.migration import explanations
from tablediff.operators.transformations import column_transformations

OLD = "id int, plain string, amount decimal(12,2), euro double, day date, number string, code string, tag string, short string, name string, flag boolean, gone string, m map<string,int>"
NEW = "ID bigint, PLAIN string, AMOUNT bigint, EURO decimal(12,2), DAY timestamp_ntz, NUMBER string, CODE int, TAG string, SHORT string, RENAMED string, FLAG string, NOISE int, M map<string,int>"


def rows(n):
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i * 7 % 300)
    old = [
        (i, f"a{i}", Decimal(i * 137 % 1000) / 100, i * 31.7, day(i), f"AB/{2000 + i % 9}/{i:05}", "xyz"[i % 3], f"t{i}", str(i), f"n{i}", i % 2 == 0, f"g{i}", {"a": i, "b": 1})
        for i in range(n)
    ]
    new = [
        (
            i, f" a{i}", i * 137 % 1000, Decimal(f"{i * 31.7 * 0.511292:.2f}"), dt.datetime.combine(day(i) + dt.timedelta(30), dt.time()), f"{2000 + i % 9}",
            10 + i % 3, f"{{'\\}}t{i}", f"{i:06}", f"N{i}", "yes" if i % 2 == 0 else "no", i * i * 7919 % 101, {"b": 1, "a": i},
        )
        for i in range(n)
    ]
    return old, new


def test_planted_transformations_are_found(spark):
    old, new = rows(90)
    new[4] = (4, None, 5, *new[4][3:6], 99, *new[4][7:])
    old += [old[1]] * 50 + [(None, *old[0][1:])]
    got = column_transformations(spark.createDataFrame(old, OLD), spark.createDataFrame(new, NEW), ["id"]).collect()
    rules = {r.column_name: r for r in got if r.record is None}
    assert {n: (r.migrated_column, r.transformation, r.exceptions) for n, r in rules.items()} == {
        "plain": ("PLAIN", "plain", 1),
        "amount": ("AMOUNT", "double(amount) * 100.0D", 1),
        "euro": ("EURO", "double(euro) * 0.511292D", 0),
        "day": ("DAY", "timestampadd(DAY, 30, CAST(day AS timestamp_ntz))", 0),
        "number": ("NUMBER", "substring(number, 4, 4)", 0),
        "code": ("CODE", "code table", 1),
        "tag": ("TAG", "concat('{\\'\\\\}', tag)", 0),
        "short": ("SHORT", "lpad(short, greatest(6, length(short)), '0')", 0),
        "name": ("RENAMED", "upper(name)", 0),
        "flag": ("FLAG", "code table", 0),
        "gone": (None, None, None),
        "m": ("M", "m", 0),
    }
    assert rules["code"].codes == {"x": "10", "y": "11", "z": "12"} and rules["plain"].pairs == 90
    exceptions = {(r.column_name, r.record, r.old_value, r.new_value) for r in got if r.record is not None}
    assert exceptions == {("plain", "4", "a4", None), ("amount", "4", "5.48", "5"), ("code", "4", "y", "99")}
    # the reported SQL gives the migrated values
    check = spark.createDataFrame(old[:3], OLD).selectExpr(*[f"string({rules[n].transformation}) AS {n}" for n in ("number", "tag", "short", "name")])
    assert [tuple(r) for r in check.collect()] == [(r[5], r[7], r[8], r[9]) for r in new[:3]]


def test_no_pairs(spark):
    empty = column_transformations(spark.createDataFrame([], OLD), spark.createDataFrame([], NEW), ["id"]).collect()
    assert {(r.transformation, r.pairs) for r in empty} == {(None, 0)}


def test_migration_transformations(spark, small):
    got = explanations.column_transformations(spark, small)
    rules = {(r.table_name, r.column_name): (r.migrated_column, r.transformation) for r in got.where("record IS NULL").collect()}
    assert rules["policy_src", "premium"] == ("PREMIUM", "premium")
    assert rules["policy_src", "channel_name"] == ("CHANNEL_NAME", "code table")
    assert rules["policy_src", "modified_by_login"] == ("MODIFIEDBYLOGIN", "modified_by_login")
    assert rules["claim_src", "loss_date"] == ("Loss_Dt", "loss_date")
    assert rules["claim_src", "attributes"] == ("Attributes", "attributes")
    counted = {tuple(r) for r in got.where("record IS NULL AND exceptions > 0").select("table_name", "column_name", "exceptions").collect()}
    listed = {tuple(r) for r in got.where("record IS NOT NULL").groupBy("table_name", "column_name").count().collect()}
    assert counted == listed and counted
