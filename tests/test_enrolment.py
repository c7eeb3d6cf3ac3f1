"""Enrolment reports and the stored person history against plain restatements, on a small invented master."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import enrolment
from rosterflow.sources.history import SCHEMA, PersonHistory

COLUMNS = "ID_PCTE NOMBRE_CENTRO TRAMO ACEPTADO_RECHAZADO GENERO_NORMALIZADO GRUPO_ETARIO RUN FECHA_NACIMIENTO anio mes".split()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    months = [(2022, m) for m in range(6, 13) if m != 11] + [(2023, m) for m in range(1, 11)] + [(2023, 0), (2024, 9)]
    out = []
    for p in range(40):
        sex = draw.choice(("FEMENINO", "MASCULINO"))
        centre, tier = draw.choice("XYZ"), draw.choice("AB")
        for year, month in months:
            if draw.random() < 0.25:
                continue
            if draw.random() < 0.15:
                centre, tier = draw.choice("XYZ"), draw.choice("ABCD")
            for c in {centre, draw.choice("XYZ") if draw.random() < 0.1 else centre}:
                status = draw.choice(("ACEPTADO", "ACEPTADO", "RECHAZADO", ""))
                born = dt.date(1980, 1, 1 + (draw.random() < 0.02)) if draw.random() < 0.9 else None
                seen = sex if draw.random() < 0.98 else "NO DEFINIDO" if p % 2 else "MASCULINO"
                zero = "0" if draw.random() < 0.05 else ""
                out.append((f"{zero}{p + 1}K", c, tier, status, seen, "5 - 9 años", f"{zero}{p + 1}", born, year, month))
    return [dict(zip(COLUMNS, r)) for r in out]


@pytest.fixture(scope="module")
def master(spark, rows):
    types = {"FECHA_NACIMIENTO": "date", "anio": "int", "mes": "int"}
    return spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in COLUMNS)).cache()


def found(df):
    """Rows as a bag, with lists as tuples and shares rounded."""
    plain = lambda v: tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v
    return Counter(tuple(map(plain, r)) for r in df.collect())


def index(r):
    return r["anio"] * 12 + r["mes"] - 1


def day(m):
    return dt.date(m // 12, m % 12 + 1, 1)


def monthly(rows):
    return [r for r in rows if 1 <= r["mes"] <= 12]


def groups(rows, *keys, of="ID_PCTE"):
    out = defaultdict(set)
    for r in rows:
        out[tuple(r[k] if isinstance(k, str) else k(r) for k in keys)].add(r[of])
    return out


def test_months_side_by_side(master, rows):
    at = groups(monthly(rows), index, "NOMBRE_CENTRO")
    months = {m for m, _ in at}
    flows, moves = Counter(), Counter()
    for m in months:
        if m - 1 not in months:
            continue
        for c in "XYZ":
            now, before = at[m, c], at[m - 1, c]
            if now | before:
                flows[m // 12, m % 12 + 1, c, len(now - before), len(before - now), len(now & before)] += 1
        for p in set().union(*(at[m, c] for c in "XYZ")):
            now, before = ({c for c in "XYZ" if p in at[k, c]} for k in (m, m - 1))
            moves.update((m // 12, m % 12 + 1, a, b) for a in before - now for b in now - before)
    assert found(enrolment.new_and_lost_enrolments(master)) == flows
    assert found(enrolment.centre_transfers(master)) == Counter({(*k, n): 1 for k, n in moves.items()})


def test_september_reports(master, rows):
    september = [r for r in rows if r["mes"] == 9]
    counts = Counter((r["anio"], r["NOMBRE_CENTRO"], r["GENERO_NORMALIZADO"], r["GRUPO_ETARIO"]) for r in september)
    assert found(enrolment.september_enrolment_by_group(master)) == Counter({(*k, n): 1 for k, n in counts.items()})
    pyramid = groups(september, "anio", "GRUPO_ETARIO", "GENERO_NORMALIZADO")
    assert found(enrolment.age_pyramid_september(master)) == Counter({(*k, len(v)): 1 for k, v in pyramid.items()})
    persons = groups(september, "anio", "NOMBRE_CENTRO")
    tiers = groups(september, "anio", "NOMBRE_CENTRO", "TRAMO")
    assert found(enrolment.tier_mix_by_centre(master)) == Counter(
        {(*k, len(v), round(len(v) / len(persons[k[:2]]), 9)): 1 for k, v in tiers.items()}
    )
    years, expected = {y for y, _ in persons}, Counter()
    for (year, centre), now in list(persons.items()):
        before = persons.get((year - 1, centre), set())
        change = (len(before), len(now) - len(before), len(now & before)) if year - 1 in years else (None,) * 3
        expected[year, centre, len(now), *change] += 1
    assert found(enrolment.september_year_over_year(master)) == expected


def test_persons_over_time(master, rows):
    at = groups(monthly(rows), "ID_PCTE", of="mes")
    months = {p: sorted({index(r) for r in monthly(rows) if r["ID_PCTE"] == p}) for (p,) in at}
    spells = Counter()
    for p, seen in months.items():
        for m in seen:
            if m - 1 not in seen:
                end = next(k for k in range(m, m + 99) if k + 1 not in seen)
                spells[p, day(m), day(end), end - m + 1] += 1
    assert found(enrolment.enrolment_spells(master)) == spells
    latest, cohorts = max(m for s in months.values() for m in s), defaultdict(list)
    for seen in months.values():
        cohorts[seen[0]].append(seen)
    kept = Counter()
    for first, members in cohorts.items():
        for k in range(min(12, latest - first) + 1):
            n = sum(first + k in seen for seen in members)
            kept[day(first), k, len(members), n, round(n / len(members), 9)] += 1
    assert found(enrolment.cohort_retention(master)) == kept
    state = Counter()
    for p, seen in months.items():
        last = [r for r in monthly(rows) if r["ID_PCTE"] == p and index(r) == seen[-1]]
        state[p, day(seen[-1]), tuple(sorted({r["NOMBRE_CENTRO"] for r in last})), len(last), seen[-1] == latest] += 1
    assert found(enrolment.person_current_state(master)) == state


def test_conflicts_within_the_master(master, rows):
    places = groups(rows, "anio", "mes", "ID_PCTE", of="NOMBRE_CENTRO")
    several = Counter({(*k, tuple(sorted(v)), len(v)): 1 for k, v in places.items() if len(v) > 1})
    assert found(enrolment.multi_centre_same_period(master)) == several
    count = Counter(r["ID_PCTE"] for r in rows)
    dates = groups([r for r in rows if r["FECHA_NACIMIENTO"]], "ID_PCTE", of="FECHA_NACIMIENTO")
    assert found(enrolment.birth_date_conflicts(master)) == Counter({(p, tuple(sorted(v)), count[p]): 1 for (p,), v in dates.items() if len(v) > 1})
    sexes = Counter((r["ID_PCTE"], r["GENERO_NORMALIZADO"]) for r in rows)
    both = {p: (sexes[p, "FEMENINO"], sexes[p, "MASCULINO"]) for p in count}
    assert found(enrolment.sex_conflicts(master)) == Counter({(p, *n): 1 for p, n in both.items() if all(n)})
    ids = groups(rows, lambda r: r["RUN"].lstrip("0"))
    total = Counter(r["RUN"].lstrip("0") for r in rows)
    assert found(enrolment.id_variants(master)) == Counter({(b, tuple(sorted(v)), len(v), total[b]): 1 for (b,), v in ids.items() if len(v) > 1})
    rates = defaultdict(Counter)
    for r in rows:
        rates[r["anio"], r["mes"], r["NOMBRE_CENTRO"]][r["ACEPTADO_RECHAZADO"]] += 1
    assert found(enrolment.rejection_rate_by_centre(master)) == Counter(
        {(*k, n.total(), n["RECHAZADO"], n[""], round(n["RECHAZADO"] / n.total(), 9)): 1 for k, n in rates.items()}
    )


def versions(rows):
    states = {}
    for r in monthly(rows):
        key, state = (r["ID_PCTE"], index(r)), (r["NOMBRE_CENTRO"], r["TRAMO"], r["ACEPTADO_RECHAZADO"])
        states[key] = max(states.get(key, state), state)
    latest, out = max(m for _, m in states), Counter()
    for (p, m), state in states.items():
        if states.get((p, m - 1)) != state:
            end = next(k for k in range(m, m + 99) if states.get((p, k + 1)) != state)
            out[p, day(m), day(end), *state, end == latest] += 1
    return out


def test_months_merge_into_the_history_in_any_order(spark, master, rows, scratch_dir):
    states = enrolment.monthly_person_state(master).cache()
    months = sorted({index(r) for r in monthly(rows)})
    whole = PersonHistory(spark, f"{scratch_dir}/whole")
    assert whole.read().count() == 0
    whole.merge(states)
    assert found(whole.read()) == versions(rows)
    history = PersonHistory(spark, f"{scratch_dir}/single")
    order = random.Random(3).sample(months, len(months))
    for m in [*order[:9], order[2], *order[9:], order[0]]:
        history.merge(states.where(F.col("midx") == m))
    assert found(history.read()) == versions(rows)
    # A month that is corrected replaces what it held, also if nothing of it is left.
    gone, less = months[-1], months[4]
    history.merge(states.where((F.col("midx") == less) & F.col("ID_PCTE").endswith("1K")), [less, gone])
    left = [r for r in rows if index(r) != gone and (index(r) != less or r["ID_PCTE"].endswith("1K")) or r["mes"] == 0]
    assert found(history.read()) == versions(left)


def test_closed_versions_are_neither_read_nor_rewritten(spark, master, scratch_dir):
    import glob

    states = enrolment.monthly_person_state(master)
    history = PersonHistory(spark, f"{scratch_dir}/history")
    history.merge(states.where("midx < 2023 * 12 + 5"))
    before = set(glob.glob(f"{scratch_dir}/history/last=*/*.parquet"))
    history.merge(states.where("midx = 2023 * 12 + 5"))
    changed = {p.split("last=")[1].split("/")[0] for p in before - set(glob.glob(f"{scratch_dir}/history/last=*/*.parquet"))}
    assert changed == {str(2023 * 12 + 4)}


def test_a_merge_that_stopped_halfway_is_mended_by_repeating_it(spark, scratch_dir):
    history = PersonHistory(spark, f"{scratch_dir}/history")
    a = ("X", "A", "ACEPTADO")
    # The month 103 was merged, but the version it extends was not yet taken out of its old place.
    spark.createDataFrame([("1K", 100, a, 102), ("1K", 100, a, 103)], SCHEMA).write.partitionBy("last").parquet(history.path)
    history.merge(spark.createDataFrame([("1K", 103, a)], "ID_PCTE string, midx int, state struct<NOMBRE_CENTRO: string, TRAMO: string, ACEPTADO_RECHAZADO: string>"))
    assert [(r["valid_from"], r["valid_to"]) for r in history.read().collect()] == [(day(100), day(103))]
