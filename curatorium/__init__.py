"""curatorium: Spark jobs that load and curate natural-history collection catalogs and their images.

The package turns file listings, transcription batches and field-patch files into catalog changes
(specimens, events, localities, collectors, determinations, taxa, attachments and image-registry
rows), and runs the maintenance work around them: redaction sync, store reconciliation, purges and
batch undo.  Every operator is a function of DataFrames built from column expressions, so Catalyst
plans the joins, aggregations and windows and the work scales with the cluster.
"""

__all__ = ["profiles", "schemas", "session"]
