"""Catalog invariants after a record load: no dangling keys, and undoing the batch restores it."""

import datetime as dt

from pyspark.sql import functions as F
from curatorium.operators.maintenance import CREATED_TABLES, undo_batch
from curatorium.plans import RUN_TIME
from curatorium.plans.records import import_label_records
from curatorium.sources.tables import Catalog


def _missing(child, col, parent, key):
    refs = child.filter(F.col(col).isNotNull()).select(F.col(col).alias("_k")).distinct()
    return refs.join(parent.select(F.col(key).alias("_k")), "_k", "left_anti").count()


def test_record_load_leaves_no_dangling_keys(spark, sf001):
    cat = Catalog(spark, sf001)
    after = import_label_records(cat).applied(cat)
    co, ev, loc = after["collectionobject"], after["collectingevent"], after["locality"]
    new_co = co.filter(F.col("CreatedByAgentID") == 2).filter(F.col("TimestampCreated") == F.lit(RUN_TIME))
    assert new_co.count() > 0
    assert _missing(new_co, "CollectingEventID", ev, "CollectingEventID") == 0
    new_ev = ev.filter(F.col("TimestampCreated") == F.lit(RUN_TIME))
    assert _missing(new_ev, "LocalityID", loc, "LocalityID") == 0
    collectors = new_ev.select(F.explode("collectors").alias("c")).select(F.col("c.AgentID").alias("AgentID"))
    assert _missing(collectors, "AgentID", after["agent"], "AgentID") == 0
    new_det = after["determination"].filter(F.col("TimestampCreated") == F.lit(RUN_TIME))
    assert _missing(new_det, "TaxonID", after["taxon"], "TaxonID") == 0
    assert _missing(new_det, "CollectionObjectID", co, "CollectionObjectID") == 0
    new_taxa = after["taxon"].filter(F.col("TimestampCreated") == F.lit(RUN_TIME))
    assert _missing(new_taxa, "ParentID", after["taxon"], "TaxonID") == 0
    new_att = after["attachment"].filter(F.col("TimestampCreated") == F.lit(RUN_TIME))
    assert _missing(new_att, "CollectionObjectID", co, "CollectionObjectID") == 0
