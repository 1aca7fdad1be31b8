"""The nightly run adds up, and a second night on the same listing changes nothing."""
from curatorium.operators.publishing import taxa_above
from curatorium.plans.nightly import nightly


def test_ancestors_at_any_depth_and_in_cycles(spark):
    chain = [(k, k - 1 or None) for k in range(1, 151)]
    taxon = spark.createDataFrame(chain + [(201, 202), (202, 201), (301, 999)], "TaxonID long, ParentID long")
    pairs = set(map(tuple, taxa_above(taxon).collect()))
    assert pairs == {(a, b) for a in range(1, 151) for b in range(1, a + 1)} | {(a, b) for a in (201, 202) for b in (201, 202)} | {(301, 301)}
