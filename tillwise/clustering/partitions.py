"""Customer clusterings defined by nearest-centre assignment."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from tillwise.clustering.scaling import Matrix
from tillwise.functions.geometry import nearest_centres
from tillwise.runtime.blocks import as_array

# Maximum number of segments for which a model or quality metric holds statistics in memory.
MAX_SEGMENTS = 2000


@dataclass(frozen=True)
class Clustering:
    """Labelled centres for nearest-centre assignment. Several centres may share a label."""

    centres: np.ndarray
    labels: np.ndarray


def with_labels(matrix: Matrix, clusterings: Mapping[str, Clustering]) -> DataFrame:
    """Add a label column to the matrix rows for each named clustering, in a single pass."""
    features = matrix.features
    by_name = dict(clusterings)

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_array(batch.select(features).columns)
            labels = [
                pa.array(
                    clustering.labels[nearest_centres(points, clustering.centres)],
                    pa.int32(),
                )
                for clustering in by_name.values()
            ]
            yield pa.record_batch(
                [*batch.columns, *labels], names=[*batch.schema.names, *by_name]
            )

    label_fields = (StructField(name, IntegerType()) for name in by_name)
    schema = StructType([*matrix.rows.schema, *label_fields])
    return matrix.rows.mapInArrow(assign_labels, schema)
