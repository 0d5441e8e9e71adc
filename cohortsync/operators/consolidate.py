"""Consolidation: many per-visit form exports in, one latest-visit row per participant out.

The meaning is that of an ordered chain of full outer joins -- visit-level forms on
(participant, visit code), participant-level forms on the participant alone -- followed by
keeping each participant's row of highest visit ordinal, ties to the highest row ids of
the forms in chain order (NULL lowest).  A participant-level form only reaches visit rows
whose visit code already came from a visit form earlier in the chain.

Executing that chain literally costs one shuffle per join, and repeated keys multiply
rows before the top-1 throws them away.  Because only the top row survives, the same
result comes from two partial-combining aggregations:

1. every visit form's rows, unioned, grouped by (participant, visit code): per form the
   row of highest id (the best member of the m*n join combinations), and the chain
   position of the first form holding that visit code;
2. those visit rows and the participant forms' rows, unioned, grouped by participant:
   the best visit (ordinal, then the forms' ids), each participant form reduced to its
   single row (latest visit, highest id, or three-state flags).

Both aggregations combine inside each task before the shuffle, so a participant holding a
third of all rows moves one row per task rather than all of its rows into one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsync.functions.scalar import in_codes, visit_ordinal
from cohortsync.operators.relational import require, union_by_name


@dataclass(frozen=True)
class FormStep:
    """One form in the consolidation chain.

    grain: 'visit' (joined on participant and visit code) or 'participant'.
    reduce (participant forms only): 'latest' keeps the row of highest visit ordinal then
    id; 'flags' turns every column into a three-state flag over all rows (1 if any value
    is in ``codes``, else 0 if any is non-NULL, else 9); None keeps the row of highest id.
    """

    form: str
    grain: str
    columns: tuple[str, ...]
    reduce: str | None = None
    codes: tuple[int, ...] = field(default=())


def output_names(chain: Sequence[FormStep], suffixes: tuple[str, str] = ("_x", "_y")) -> dict[tuple[str, str], str]:
    """Column names after the chain: a name carried by two forms gets _x then _y."""
    counts = Counter(c for s in chain for c in s.columns)
    seen: Counter = Counter()
    names = {}
    for s in chain:
        for c in s.columns:
            if counts[c] == 1:
                names[(s.form, c)] = c
            elif counts[c] == 2:
                names[(s.form, c)] = c + suffixes[seen[c]]
                seen[c] += 1
            else:
                raise ValueError(f"column {c} is carried by more than two forms")
    return names


def consolidate(
    forms: Mapping[str, DataFrame],
    chain: Sequence[FormStep],
    key: str = "RID",
    visit_code: str = "VISCODE",
    row_id: str = "ID",
    business_key: str = "REGTRYID",
    strict: bool = True,
) -> DataFrame:
    """One row per participant with a business key: its latest visit across all forms.

    ``forms`` maps form names to cleaned exports (sentinels already NULL).  Output columns:
    key, visit code, ``visit`` (the ordinal), the business-key form's columns, then the
    other forms' columns in chain order.  In strict mode a visit code without an ordinal,
    or a NULL visit code in a 'latest' form, fails the job; lenient mode drops such rows.
    """
    names = output_names(chain)
    pos = {s.form: i for i, s in enumerate(chain)}
    # A NULL participant id matches nothing in an equi-join chain, so such rows can never
    # reach a registry id; dropping them keeps NULL ids from grouping together here.
    forms = {name: df.where(F.col(key).isNotNull()) for name, df in forms.items()}
    visit_steps = [s for s in chain if s.grain == "visit"]
    part_steps = [s for s in chain if s.grain == "participant"]

    def packed(step: FormStep) -> Column:
        head = [F.col(row_id)] if row_id in forms[step.form].columns else []
        return F.struct(*head, *[F.col(c).alias(names[(step.form, c)]) for c in step.columns])

    # 1. Visit forms, one row per (participant, visit code).  Each form fills its own slot;
    #    unionByName fills the other slots with NULL.
    parts = []
    for s in visit_steps:
        df = forms[s.form].where(F.col(visit_code).isNotNull())
        if strict:
            df = require(df, visit_ordinal(F.col(visit_code), strict=False).isNotNull(), F.concat(F.lit(f"visit code without an ordinal in form {s.form}: "), F.col(visit_code)))
        parts.append(df.select(F.col(key), F.col(visit_code), F.lit(pos[s.form]).alias("__first"), packed(s).alias(f"__v_{s.form}")))
    per_visit = union_by_name(parts).groupBy(key, visit_code).agg(
        F.min("__first").alias("__first"), *[F.max(f"__v_{s.form}").alias(f"__v_{s.form}") for s in visit_steps]
    )
    ordinal = visit_ordinal(F.col(visit_code), strict=False)
    visit_struct = F.struct(
        ordinal.alias("visit"),
        *[F.col(f"__v_{s.form}").getField(row_id).alias(f"__id_{s.form}") for s in visit_steps if row_id in forms[s.form].columns],
        F.col(visit_code),
        F.col("__first"),
        *[F.col(f"__v_{s.form}") for s in visit_steps],
    )
    visits = per_visit.select(F.col(key), visit_struct.alias("__visit"))
    if not strict:
        visits = visits.where(F.col("__visit.visit").isNotNull())

    # 2. Participant forms, reduced with the visits in one aggregation per participant.
    unioned = [visits]
    aggs = [F.max("__visit").alias("__visit")]
    for s in part_steps:
        df = forms[s.form]
        if s.reduce == "flags":
            # Reduce the (typically largest) form first with a hash aggregation of
            # booleans, so only one row per participant enters the struct aggregation.
            pre = [F.bool_or(in_codes(c, s.codes)).alias(f"__p_{s.form}_{i}") for i, c in enumerate(s.columns)]
            pre += [F.bool_or(F.col(c).isNotNull()).alias(f"__n_{s.form}_{i}") for i, c in enumerate(s.columns)]
            df = df.groupBy(key).agg(*pre)
            own = [F.lit(True).alias(f"__h_{s.form}")]
            own += [F.col(f"__p_{s.form}_{i}") for i in range(len(s.columns))]
            own += [F.col(f"__n_{s.form}_{i}") for i in range(len(s.columns))]
            aggs += [F.bool_or(o).alias(o) for o in [f"__h_{s.form}"] + [f"__{k}_{s.form}_{i}" for k in ("p", "n") for i in range(len(s.columns))]]
        elif s.reduce == "latest":
            ordinal_of = visit_ordinal(F.col(visit_code), strict=False)
            if strict:
                df = require(df, ordinal_of.isNotNull(), F.concat(F.lit(f"NULL or unreadable visit code in form {s.form}: "), F.coalesce(F.col(visit_code), F.lit("NULL"))))
            else:
                df = df.where(ordinal_of.isNotNull())
            own = [F.struct(ordinal_of.alias("__o"), packed(s).alias("__row")).alias(f"__r_{s.form}")]
            aggs.append(F.max(f"__r_{s.form}").alias(f"__r_{s.form}"))
        else:
            own = [packed(s).alias(f"__r_{s.form}")]
            aggs.append(F.max(f"__r_{s.form}").alias(f"__r_{s.form}"))
        unioned.append(df.select(F.col(key), *own))
    per_participant = union_by_name(unioned).groupBy(key).agg(*aggs).where(F.col("__visit").isNotNull())

    # 3. Project: participant values only reach visit codes first seen before their form.
    out: dict[str, Column] = {
        key: F.col(key),
        visit_code: F.col(f"__visit.{visit_code}"),
        "visit": F.col("__visit.visit"),
    }
    first = F.col("__visit.__first")
    for s in chain:
        if s.grain == "visit":
            for c in s.columns:
                n = names[(s.form, c)]
                out[n] = F.col(f"__visit.__v_{s.form}").getField(n)
            continue
        reached = first < F.lit(pos[s.form])
        if s.reduce == "flags":
            for i, c in enumerate(s.columns):
                flag = (
                    F.when(F.col(f"__p_{s.form}_{i}"), F.lit(1))
                    .when(F.col(f"__n_{s.form}_{i}"), F.lit(0))
                    .otherwise(F.lit(9))
                )
                out[names[(s.form, c)]] = F.when(reached & F.col(f"__h_{s.form}"), flag)
        elif s.reduce == "latest":
            for c in s.columns:
                n = names[(s.form, c)]
                out[n] = F.when(reached, F.col(f"__r_{s.form}.__row").getField(n))
        else:
            for c in s.columns:
                n = names[(s.form, c)]
                out[n] = F.when(reached, F.col(f"__r_{s.form}").getField(n))

    ordered = [key, visit_code, "visit"]
    bk_form = next((s for s in chain if business_key in s.columns), None)
    if bk_form is not None:
        ordered += [names[(bk_form.form, c)] for c in bk_form.columns]
    ordered += [n for n in out if n not in ordered]
    result = per_participant.select(*[out[n].alias(n) for n in ordered])
    if bk_form is not None:
        result = result.where(F.col(names[(bk_form.form, business_key)]).isNotNull())
    return result
