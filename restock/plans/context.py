"""Shared intermediates of the jobs that read one data folder.

``SalesData`` builds each intermediate once, on first use, as a lazy DataFrame.
Scalars a plan needs as literals (latest sale time, customer counts, scaling
statistics) are single aggregate rows computed once and kept on the object.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from restock.operators import candidates as cand
from restock.operators import features as feat
from restock.operators import profile as prof
from restock.operators.cleaning import clean_history
from restock.sources.sales import read_sales_table
from restock.sources.tables import read_table


class SalesData:
    """Lazy intermediates over the tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, history: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._history = history
        self._lines: DataFrame | None = None
        self._segments: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        """The sales feed under internal column names."""
        if self._history is not None:
            return self._history
        return read_sales_table(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_history(self.raw)

    @cached_property
    def max_micros(self) -> int | None:
        return feat.max_sale_micros(self.clean)

    @cached_property
    def month(self) -> int | None:
        return feat.reference_month(self.max_micros)

    @property
    def lines(self) -> DataFrame:
        if self._lines is None:
            self._lines = feat.line_features(self.clean, self.max_micros)
        return self._lines

    @lines.setter
    def lines(self, value: DataFrame) -> None:
        """Replace the enriched lines, e.g. by a checkpointed copy of them."""
        self._lines = value

    @cached_property
    def totals(self) -> DataFrame:
        return feat.customer_totals(self.lines)

    @cached_property
    def derived(self) -> DataFrame:
        return feat.with_totals(self.lines, self.totals)

    @cached_property
    def slim(self) -> DataFrame:
        return feat.history_slim(self.lines)

    @cached_property
    def profile(self) -> DataFrame:
        """One row per customer; kept (memory, then disk) because scaling statistics,
        counts and the final plans all read it."""
        return prof.customer_profile(self.lines).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def scaling(self):
        return prof.scaling_stats(self.profile)

    @cached_property
    def scaled(self) -> DataFrame:
        return prof.profile_scaled(self.profile, self.scaling)

    @cached_property
    def pair_stats(self) -> DataFrame:
        return cand.pair_stats(cand.narrow_history(self.lines), self.max_micros)

    @cached_property
    def product_stats(self) -> DataFrame:
        return cand.product_stats(cand.narrow_history(self.lines))

    @cached_property
    def customer_base(self) -> DataFrame:
        return cand.customer_base_of_lines(self.lines)

    @cached_property
    def pair_totals(self) -> DataFrame:
        return cand.pair_totals(self.slim)

    # --- segmentation and neighbour model -------------------------------------

    def tuning_sample(self, minimum: int = 0, fraction: float = 0.30) -> DataFrame:
        """Reproducible sample of profiled customers used to tune parameters."""
        from restock.operators.sampling import param_sample

        return param_sample(self.profile, fraction, minimum)

    @cached_property
    def segment_choice(self) -> tuple[int, float]:
        """(k, silhouette) of the best k-means segmentation of the tuning sample."""
        from restock.operators.segments import choose_k

        sample = self.scaled.join(self.tuning_sample(0), "cliente_id", "left_semi")
        return choose_k(self.spark, sample)

    @property
    def segments(self) -> DataFrame:
        """k-means segment of every profiled customer."""
        if self._segments is None:
            from restock.operators.segments import kmeans_segments

            self._segments = kmeans_segments(self.scaled, self.segment_choice[0]).cache()
        return self._segments

    @segments.setter
    def segments(self, value: DataFrame) -> None:
        """Use these segments (e.g. labels of a model fitted elsewhere) from now on."""
        self._segments = value

    def vectors(self, segments: DataFrame | None = None) -> DataFrame:
        """Neighbour-model vector parts of every customer (segment 0 when None)."""
        from restock.operators.neighbors import neighbor_vectors

        return neighbor_vectors(self.scaled, segments)

    def distance_curve(self, segments: DataFrame | None = None) -> DataFrame:
        from restock.operators.neighbors import distance_curve

        sample = self.vectors(segments).join(self.tuning_sample(100), "cliente_id", "left_semi")
        return distance_curve(self.spark, sample)

    @cached_property
    def neighbor_k(self) -> int:
        """Neighbour count at the elbow of the distance curve of the k-means segmentation."""
        from restock.operators.neighbors import knn_elbow

        return knn_elbow(self.distance_curve(self.segments))

    # --- quantity model ----------------------------------------------------------

    @cached_property
    def fixed_segments(self) -> DataFrame:
        """Stand-in segmentation: nearest of the scaled profiles of the four smallest ids."""
        from restock.operators import segments as seg

        return seg.assign_to_centres(self.scaled, seg.first_customers_as_centres(self.scaled, 4))

    def training_set(self, segments: DataFrame | None) -> DataFrame:
        from restock.operators.quantity import rf_training_set

        return rf_training_set(self.lines, self.totals, segments)

    @cached_property
    def training(self) -> DataFrame:
        """Forest training rows with the stand-in segmentation, cached for the fits."""
        return self.training_set(self.fixed_segments).cache()

    @cached_property
    def dictionary(self) -> DataFrame:
        from restock.operators.quantity import ordinal_dictionary

        return ordinal_dictionary(self.training).cache()

    @cached_property
    def search(self) -> DataFrame:
        from restock.operators.quantity import rf_search

        return rf_search(self.spark, self.training, self.dictionary).cache()

    @cached_property
    def forest(self):
        from restock.operators.quantity import chosen_params, fit_forest

        return fit_forest(self.training, self.dictionary, chosen_params(self.search))
