"""Map drifting file layouts onto one schema with a declarative mapping.

A mapping lists, per target column in output order, the sources to try in
priority order: a header name, or a :class:`~meterline.feeds.Derive` that
computes the value from several columns.  The first source present in a
file's header wins even when its value is empty; a derivation is present
when all its parameter columns are.  Unmatched targets are NULL and
unmapped input columns are dropped.

The choice is made once per file, on the one-row-per-file header table
(``_pick_<target>`` and ``_idx_<name>`` columns), and travels to the data
lines with the broadcast header join; a data line then only indexes its
field array.  Derivations are looked up by name in a registry, which takes three
kinds: functions from columns to a column, functions on Arrow arrays for what
columns cannot express, and ``DataFrame`` steps, which may join as the zone lookup
does.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.feeds import Derive

# (df, argument columns, output column name, context) -> df with that column
Derivation = Callable[[DataFrame, Sequence[Column], str, Mapping], DataFrame]


@dataclass
class Registry:
    derivations: dict[str, Derivation] = field(default_factory=dict)

    def register(self, name: str, fn: Derivation) -> None:
        self.derivations[name] = fn

    def register_column(self, name: str, fn: Callable[..., Column]) -> None:
        """``fn`` takes one text column per parameter and returns a column."""
        self.register(name, lambda df, args, out, context: df.withColumn(out, fn(*args)))

    def register_arrow(self, name: str, fn: Callable[..., pa.Array], returns: str = "string", side: object = None) -> None:
        """``fn`` takes one Arrow array of texts per parameter, and ``side`` after them
        if given, and returns an array of as many values of the type ``returns``.

        It runs in Python workers, a batch of rows at a time.  ``side`` is data that
        every call needs, such as a lookup; it is sent to each executor once."""

        def step(df: DataFrame, args: Sequence[Column], out: str, context: Mapping) -> DataFrame:
            held = df.sparkSession.sparkContext.broadcast(side)

            def call(rows: pa.Array) -> pa.Array:
                return fn(*rows.flatten(), *([] if held.value is None else [held.value]))

            return df.withColumn(out, F.arrow_udf(call, returns)(F.struct(*args)))

        self.register(name, step)

    def get(self, name: str) -> Derivation:
        if name not in self.derivations:
            raise KeyError(f"no derivation named {name!r}")
        return self.derivations[name]


def _named(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def _idx_col(name: str) -> str:
    return "_idx_" + name


def _pick_col(target: str) -> str:
    return "_pick_" + target


def referenced_names(mapping: Mapping[str, Sequence]) -> list[str]:
    names: list[str] = []
    for sources in mapping.values():
        for s in sources:
            names.extend(s.params if isinstance(s, Derive) else [s])
    return list(dict.fromkeys(names))


def resolve(headers: DataFrame, mapping: Mapping[str, Sequence], header_col: str = "header") -> DataFrame:
    """Per file: the 1-based position of the last occurrence of every
    referenced name (0 if absent) and, per target, the number of the first
    present source (0 if none)."""
    h = F.col(header_col)
    idx = {}
    for name in referenced_names(mapping):
        idx[name] = F.when(
            F.array_contains(h, name), F.size(h) - F.array_position(F.reverse(h), name) + 1
        ).otherwise(F.lit(0)).cast("int")
    cols = [idx[n].alias(_idx_col(n)) for n in idx]
    for target, sources in mapping.items():
        pick = F.lit(0)
        for k in range(len(sources), 0, -1):
            s = sources[k - 1]
            names = s.params if isinstance(s, Derive) else [s]
            present = None
            for n in names:
                p = idx[n] > 0
                present = p if present is None else present & p
            pick = F.when(present, F.lit(k)).otherwise(pick)
        cols.append(pick.cast("int").alias(_pick_col(target)))
    return headers.select("*", *cols)


def field_value(name: str, fields: str = "fields") -> Column:
    """The text of a header name's field; NULL when the field is missing or
    empty.  Only evaluated where the name is present."""
    i = _named(_idx_col(name))
    return F.nullif(F.try_element_at(F.col(fields), i), F.lit(""))


def conform(parsed: DataFrame, mapping: Mapping[str, Sequence], registry: Registry,
            context: Mapping | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Conform resolved, parsed lines (see :func:`resolve`) to the mapping's
    targets, in mapping order, after the ``keep`` columns."""
    context = context or {}
    df = parsed
    derived: dict[tuple[str, str, int], str] = {}
    for target, sources in mapping.items():
        pick = _named(_pick_col(target))
        # Sources that differ only in their parameters share one call.
        calls: OrderedDict[tuple[str, int], list[tuple[int, Derive]]] = OrderedDict()
        for k, s in enumerate(sources, start=1):
            if isinstance(s, Derive):
                calls.setdefault((s.name, len(s.params)), []).append((k, s))
        for (name, n_args), alts in calls.items():
            args = []
            for a in range(n_args):
                expr = None
                for k, d in alts:
                    v = field_value(d.params[a])
                    expr = F.when(pick == k, v) if expr is None else expr.when(pick == k, v)
                args.append(expr)
            out = f"_drv_{len(derived)}"
            df = registry.get(name)(df, args, out, context)
            derived[(target, name, n_args)] = out
    outs = []
    for target, sources in mapping.items():
        pick = _named(_pick_col(target))
        expr = None
        for k, s in enumerate(sources, start=1):
            if isinstance(s, Derive):
                v = F.col(derived[(target, s.name, len(s.params))]).cast("string")
            else:
                v = field_value(s)
            expr = F.when(pick == k, v) if expr is None else expr.when(pick == k, v)
        outs.append((expr if expr is not None else F.lit(None).cast("string")).alias(target))
    return df.select(*keep, *outs)


def mapping_from_config(config: Mapping[str, Sequence[Mapping]], aliases: Mapping[str, str] | None = None
                        ) -> OrderedDict[str, list]:
    """A mapping from its JSON form, keeping the target order::

        {"target": [{"type": "column", "content": "name"},
                    {"type": "function",
                     "content": {"func_name": "zone", "params": ["lon", "lat"]}}]}

    ``aliases`` renames function names to registry names."""
    aliases = aliases or {}
    out: OrderedDict[str, list] = OrderedDict()
    for target, sources in config.items():
        resolved: list = []
        for src in sources:
            kind = src.get("type")
            if kind == "column":
                resolved.append(str(src["content"]).strip().lower())
            elif kind == "function":
                body = src["content"]
                name = aliases.get(body["func_name"], body["func_name"])
                resolved.append(Derive(name, tuple(str(p).strip().lower() for p in body["params"])))
            else:
                raise ValueError(f"unknown source type {kind!r} for {target!r}")
        out[str(target).strip().lower()] = resolved
    return out
