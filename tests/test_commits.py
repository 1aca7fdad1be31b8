"""Table versions, loads with their writes, and undoing a load from its ledger."""

import datetime as dt

import pytest
from curatorium.operators.maintenance import UnknownBatchError
from curatorium.plans.images import import_botany_images
from curatorium.sources.tables import Catalog


def agents(spark, *ids):
    return spark.createDataFrame([(i, f"name {i}") for i in ids], "AgentID long, LastName string")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_to_write_are_made_from_stored_links(spark, sf001):
    changes = import_botany_images(Catalog(spark, sf001))
    assert "FileScan" not in plan_of(changes.inserts["attachment"]) + plan_of(changes.inserts["attachment_link"])
    assert changes.inserts["attachment"].count() > 0
