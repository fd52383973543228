"""Readers and writers: raw tables bound by name, CSV, Parquet and catalog sinks."""

from rentscope.sources.tables import (
    bind_by_name, delivery_order, read_raw, table_path, with_input_order,
)
