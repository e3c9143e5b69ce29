"""Features by name: ``view:feature`` references, services, and a store for all views.

A registry knows the feature views, the on-demand views computed from their features
and request values, and the services that bundle both.  Retrieval takes references
(``driver_hourly_stats:conv_rate``), whole views (``driver_hourly_stats``) or the name
of a service, and plans one point-in-time join, or one snapshot lookup, for each view
that they need.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlake.functions.pandas_transform import conv_rate_plus_values, pandas_columns
from fraudlake.functions.transforms import conv_rate_plus
from fraudlake.operators.asof import asof_join
from fraudlake.plans import features as FE


@dataclass(frozen=True)
class OnDemandView:
    """Features computed at request time.

    ``inputs`` are references to stored features, ``request`` names columns of the
    entity rows.  ``compute`` gets both by their plain names and returns a struct of
    ``features``.
    """

    name: str
    inputs: tuple[str, ...]
    request: tuple[str, ...]
    features: tuple[str, ...]
    compute: Callable[[Mapping[str, Column]], Column]


def _full_name(view: str, feature: str) -> str:
    return f"{view}__{feature}"


class FeatureRegistry:
    """Views, on-demand views and services by their names."""

    def __init__(self, views: Iterable[FE.FeatureView], on_demand: Iterable[OnDemandView] = (),
                 services: Mapping[str, Sequence[str]] | None = None):
        self.views = {v.name: v for v in views}
        self.on_demand = {v.name: v for v in on_demand}
        self.services = dict(services or {})
        for service in self.services:
            self.resolve(service)

    def resolve(self, features: str | Sequence[str]) -> list[tuple[str, str]]:
        """(view, feature) of a service or of a list of references; unknown names raise a ValueError."""
        if isinstance(features, str):
            if features not in self.services:
                raise ValueError(f"unknown service {features!r}; known: {sorted(self.services)}")
            features = self.services[features]
        found = []
        for reference in features:
            name, _, feature = reference.partition(":")
            view = self.views.get(name) or self.on_demand.get(name)
            if view is None:
                raise ValueError(f"unknown feature view {name!r}; known: {sorted([*self.views, *self.on_demand])}")
            if feature and feature not in view.features:
                raise ValueError(f"view {name!r} has no feature {feature!r}; it has {list(view.features)}")
            found += [(name, f) for f in ([feature] if feature else view.features)]
        return list(dict.fromkeys(found))

    def stored_views(self, features: str | Sequence[str]) -> list[str]:
        """The feature views that have to be read, those behind on-demand views included."""
        wanted = self.resolve(features)
        inputs = [w for v, _ in wanted if v in self.on_demand for w in self.resolve(self.on_demand[v].inputs)]
        return list(dict.fromkeys(v for v, _ in [*wanted, *inputs] if v in self.views))

    def _retrieve(self, rows: DataFrame, features: str | Sequence[str], full_names: bool,
                  attach: Callable[[DataFrame, FE.FeatureView, list[str]], DataFrame]) -> DataFrame:
        """``rows`` with the features; ``attach`` adds one view's features under their full names."""
        wanted = self.resolve(features)
        names = [_full_name(*w) if full_names else w[1] for w in wanted]
        clash = {n for n in names if names.count(n) > 1 or n in rows.columns}
        if clash:
            raise ValueError(f"several columns would be named {sorted(clash)}; ask for full names")
        computed = [self.on_demand[v] for v in dict.fromkeys(v for v, _ in wanted) if v in self.on_demand]
        stored = dict.fromkeys([w for w in wanted if w[0] in self.views]
                               + [w for view in computed for w in self.resolve(view.inputs)])
        out = rows
        for view in dict.fromkeys(v for v, _ in stored):
            out = attach(out, self.views[view], [f for v, f in stored if v == view])
        for view in computed:
            inputs = {f: F.col(_full_name(v, f)) for v, f in self.resolve(view.inputs)}
            out = out.withColumn(view.name, view.compute(inputs | {c: F.col(c) for c in view.request}))
        return out.select(*rows.columns, *[
            (F.col(v)[f] if v in self.on_demand else F.col(_full_name(v, f))).alias(name)
            for (v, f), name in zip(wanted, names)])

    def training_set(self, spine: DataFrame, history: Mapping[str, DataFrame], features: str | Sequence[str],
                     spine_ts: str = "event_timestamp", full_names: bool = False) -> DataFrame:
        """Every spine row with the features as of its time; ``history`` holds each view's rows by its name."""
        def attach(out: DataFrame, view: FE.FeatureView, names: list[str]) -> DataFrame:
            resolved = FE.dedup_view(history[view.name].select(*view.columns), view).select(
                *view.keys, view.ts, *[F.col(f).alias(_full_name(view.name, f)) for f in names])
            return asof_join(out, resolved, view.keys, spine_ts, view.ts,
                             [_full_name(view.name, f) for f in names], view.ttl_us)

        return self._retrieve(spine, features, full_names, attach)

    def serve(self, entities: DataFrame, snapshots: Mapping[str, DataFrame], features: str | Sequence[str],
              full_names: bool = False) -> DataFrame:
        """Every entity row with the features of its snapshot rows; NULL for unknown entities."""
        def attach(out: DataFrame, view: FE.FeatureView, names: list[str]) -> DataFrame:
            full = [_full_name(view.name, f) for f in names]
            snapshot = snapshots[view.name].select(*view.keys, *[F.col(f).alias(n) for f, n in zip(names, full)])
            return FE.lookup_features(snapshot, out, list(view.keys), full)

        return self._retrieve(entities, features, full_names, attach)


class FeatureStore:
    """A snapshot and a history of pushed rows for every view of a registry, below ``root`` on shared storage."""

    def __init__(self, spark: SparkSession, root: str, registry: FeatureRegistry):
        self.registry = registry
        self.views = {name: FE.SnapshotStore(spark, os.path.join(root, name), view)
                      for name, view in registry.views.items()}

    def materialize(self, history: Mapping[str, DataFrame], end: dt.datetime) -> None:
        """Bring the snapshots of all views in ``history`` up to ``end``; each goes on from its own last end."""
        for name, rows in history.items():
            self.views[name].materialize(rows, end)

    def push(self, view: str, rows: DataFrame, to: str = "both", batch_id: str | None = None) -> None:
        """Add fresh rows to a view's history ("offline"), its snapshot ("online"), or both."""
        self.views[view].push(rows, to, batch_id)

    def serve(self, entities: DataFrame, features: str | Sequence[str], full_names: bool = False) -> DataFrame:
        snapshots = {name: self.views[name].snapshot() for name in self.registry.stored_views(features)}
        return self.registry.serve(entities, snapshots, features, full_names)

    def training_set(self, spine: DataFrame, history: Mapping[str, DataFrame], features: str | Sequence[str],
                     spine_ts: str = "event_timestamp", full_names: bool = False) -> DataFrame:
        """As ``FeatureRegistry.training_set``, with the pushed rows of each view added to its history."""
        both = {name: rows.select(*self.views[name].view.columns).unionByName(
            self.views[name].history().drop("push_batch")) for name, rows in history.items()}
        return self.registry.training_set(spine, both, features, spine_ts, full_names)


REQUEST_VALUES = ("val_to_add", "val_to_add_2")
RATE_SUMS = ("conv_rate_plus_val1", "conv_rate_plus_val2")

REGISTRY = FeatureRegistry(
    [FE.DRIVER_HOURLY_STATS, FE.DRIVER_HOURLY_STATS_FRESH, FE.TRANSACTION_FEATURES, FE.FRAUD_LABELS],
    [OnDemandView("transformed_conv_rate", ("driver_hourly_stats:conv_rate",), REQUEST_VALUES, RATE_SUMS,
                  lambda c: F.struct(*[conv_rate_plus(c["conv_rate"], c[v]).alias(name)
                                       for v, name in zip(REQUEST_VALUES, RATE_SUMS)])),
     # the user's own pandas function
     OnDemandView("transformed_conv_rate_fresh", ("driver_hourly_stats_fresh:conv_rate",), REQUEST_VALUES, RATE_SUMS,
                  lambda c: pandas_columns(conv_rate_plus_values, ", ".join(f"{n} double" for n in RATE_SUMS))(c))],
    {"driver_activity_v1": ("driver_hourly_stats:conv_rate", "transformed_conv_rate"),
     "driver_activity_v2": ("driver_hourly_stats", "transformed_conv_rate"),
     "driver_activity_v3": ("driver_hourly_stats_fresh", "transformed_conv_rate_fresh")})
