"""Named reports and warehouse jobs. Each public job takes ``(spark, root)``,
where ``root`` is the folder holding the extract tables (or a ``Warehouse``),
and returns a lazy DataFrame."""
