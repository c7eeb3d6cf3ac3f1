"""Roster rules as one frozen configuration object.

Every operator takes its rules from a :class:`RosterRules` value, so the same
code serves any periodic roster whose field spellings, date formats, recode
map or age bands differ from the defaults below.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Canonical roster fields and the header spellings that feed each of them,
# in priority order.
DEFAULT_ALIASES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("RUN", ("RUN", "RUT")),
    ("DV", ("DV", "DIGITO_VERIFICADOR")),
    ("FECHA_NACIMIENTO", ("FECHA_NACIMIENTO", "FECHA_NAC")),
    ("FECHA_CORTE", ("FECHA_CORTE",)),
    ("NOMBRE_CENTRO", ("NOMBRE_CENTRO", "CENTRO_SALUD", "ESTABLECIMIENTO")),
    ("COD_CENTRO", ("COD_CENTRO", "CODIGO_CENTRO", "CODIGO_CENTRO_PROCEDENCIA")),
    ("ACEPTADO_RECHAZADO", ("ACEPTADO_RECHAZADO", "SITUACION", "ESTADO")),
    ("GENERO", ("GENERO", "SEXO")),
    ("TRAMO", ("TRAMO", "TRAMO_PREVISION", "NIVEL")),
)

# Extra free-text column some extracts carry; kept in the raw layer only.
DEFAULT_EXTRA_COLUMNS: tuple[str, ...] = ("NOTA",)

DATE_FIELDS: tuple[str, ...] = ("FECHA_NACIMIENTO", "FECHA_CORTE")

# Gender codes (after cleaning) and the published label each maps to.
DEFAULT_GENDER_MAP: tuple[tuple[str, str], ...] = (
    ("F", "FEMENINO"),
    ("MUJER", "FEMENINO"),
    ("M", "MASCULINO"),
    ("HOMBRE", "MASCULINO"),
)
DEFAULT_GENDER_OTHER = "NO DEFINIDO"

# Age-band labels: below the first edge, one band per pair of edges, and
# the open band from the last edge on.  Labels are published text.
DEFAULT_AGE_EDGES: tuple[int, ...] = (1, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80)
AGE_BAND_BELOW = "Menos de 1 año"
AGE_BAND_FORMAT = "{lo} - {hi} años"
AGE_BAND_OPEN = "{lo} y mas años"
AGE_BAND_UNKNOWN = "Sin Información"

# Separator of the row fingerprint's fields (unit separator, U+001F).
FINGERPRINT_SEPARATOR = "\u001f"


@dataclass(frozen=True)
class RosterRules:
    """Rules that turn raw roster extracts into the published layers."""

    aliases: tuple[tuple[str, tuple[str, ...]], ...] = DEFAULT_ALIASES
    extra_columns: tuple[str, ...] = DEFAULT_EXTRA_COLUMNS
    date_fields: tuple[str, ...] = DATE_FIELDS
    gender_map: tuple[tuple[str, str], ...] = DEFAULT_GENDER_MAP
    gender_other: str = DEFAULT_GENDER_OTHER
    age_edges: tuple[int, ...] = DEFAULT_AGE_EDGES
    cutoff_month: int = 9
    fallback_year: int = 2026
    fingerprint_separator: str = FINGERPRINT_SEPARATOR
    input_suffix: str = ".txt"
    null_tokens: tuple[str, ...] = ("", "NA")
    # Largest number of copies one task expands when listing quarantined
    # duplicates; bigger groups are split across tasks.
    expand_chunk: int = 1_000_000
    source_columns: tuple[str, ...] = field(default=())

    @property
    def canonical_fields(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.aliases)

    @property
    def text_fields(self) -> tuple[str, ...]:
        return tuple(f for f in self.canonical_fields if f not in self.date_fields)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """Every source column the raw layer keeps, in a fixed order."""
        if self.source_columns:
            return self.source_columns
        cols: list[str] = []
        for _, names in self.aliases:
            cols.extend(n for n in names if n not in cols)
        cols.extend(c for c in self.extra_columns if c not in cols)
        return tuple(cols)

    @property
    def known_header_names(self) -> tuple[str, ...]:
        cols: list[str] = []
        for _, names in self.aliases:
            cols.extend(n for n in names if n not in cols)
        return tuple(cols)

    def age_bands(self) -> list[tuple[int | None, int | None, str]]:
        """(low, high_exclusive, label) for every band; None marks an open end."""
        edges = self.age_edges
        bands: list[tuple[int | None, int | None, str]] = [(None, edges[0], AGE_BAND_BELOW)]
        for lo, hi in zip(edges, edges[1:]):
            bands.append((lo, hi, AGE_BAND_FORMAT.format(lo=lo, hi=hi - 1)))
        bands.append((edges[-1], None, AGE_BAND_OPEN.format(lo=edges[-1])))
        return bands


DEFAULT_RULES = RosterRules()

# Column layout of the cleaned layer and of the published master.
SILVER_COLUMNS: tuple[str, ...] = DEFAULT_RULES.canonical_fields + ("anio", "mes", "source_file")
DERIVED_COLUMNS: tuple[str, ...] = (
    "ID_PCTE",
    "DSM_TCO",
    "GENERO_NORMALIZADO",
    "EDAD_EN_FECHA_CORTE",
    "GRUPO_ETARIO",
)
MASTER_COLUMNS: tuple[str, ...] = SILVER_COLUMNS + DERIVED_COLUMNS
QUARANTINE_COLUMNS: tuple[str, ...] = SILVER_COLUMNS + ("ROW_HASH",) + DERIVED_COLUMNS + ("rn",)
MASTER_SORT: tuple[str, ...] = ("NOMBRE_CENTRO", "FECHA_CORTE", "GENERO_NORMALIZADO", "GRUPO_ETARIO")
