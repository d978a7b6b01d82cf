"""The census tables: schools, class counts and enrolment counts.

All three share the logical key (nu_ano_censo, co_entidade), which is not
unique: repeated and conflicting rows are kept, never de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import types as T

from quadro.spec import TableSpec

KEYS = ("nu_ano_censo", "co_entidade")

_S, _I, _L, _H = T.StringType(), T.IntegerType(), T.LongType(), T.ShortType()


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


# Accessibility flags of the school table (handrail, lift, tactile floor,
# ramps, wide doors, tactile signs).
ACCESSIBILITY_FLAGS = [
    "in_acessibilidade_corrimao",
    "in_acessibilidade_elevador",
    "in_acessibilidade_pisos_tateis",
    "in_acessibilidade_rampas",
    "in_acessibilidade_vao_livre",
    "in_acessibilidade_sinalizacao_tatil",
]

ESCOLAS = TableSpec(
    name="escolas",
    schema=_schema(
        [
            ("nu_ano_censo", _I),
            ("co_entidade", _L),
            ("no_entidade", _S),
            ("co_uf", _I),
            ("sg_uf", _S),
            ("co_municipio", _I),
            ("no_municipio", _S),
            ("tp_dependencia", _H),
            ("tp_localizacao", _H),
            ("tp_situacao_funcionamento", _H),
            ("in_agua_potavel", _H),
            ("in_agua_rede_publica", _H),
            ("in_energia_inexistente", _H),
            ("in_energia_rede_publica", _H),
            ("in_internet", _H),
            ("in_banda_larga", _H),
        ]
        + [(f, _H) for f in ACCESSIBILITY_FLAGS]
    ),
    keys=KEYS,
    required=("nu_ano_censo", "co_entidade"),
    # Column length limits of the silver school table.
    max_length={"no_entidade": 200, "sg_uf": 2, "no_municipio": 150},
    # Source header aliases, applied before columns are matched.
    aliases={"CO_TURMA": "ID_TURMA", "CO_MATRICULA": "ID_MATRICULA"},
    partition_by="nu_ano_censo",
)


def _count_table(name: str, prefix: str) -> TableSpec:
    stages = ["bas", "inf", "fund", "med", "prof", "eja"]
    return TableSpec(
        name=name,
        schema=_schema([("nu_ano_censo", _I), ("co_entidade", _L)] + [(f"{prefix}_{s}", _I) for s in stages]),
        keys=KEYS,
        aliases={"CO_TURMA": "ID_TURMA", "CO_MATRICULA": "ID_MATRICULA"},
        partition_by="nu_ano_censo",
    )


TURMAS = _count_table("turmas", "qt_tur")
MATRICULAS = _count_table("matriculas", "qt_mat")

SPECS = {s.name: s for s in (ESCOLAS, TURMAS, MATRICULAS)}
TABLE_ORDER = ("escolas", "turmas", "matriculas")

# Names of the stored tables: typed history and landed text batch per table.
HISTORY_TABLE = {"escolas": "escola_hist", "turmas": "turma_hist", "matriculas": "matricula_hist"}
BATCH_TABLE = {"escolas": "escola_lote", "turmas": "turma_lote", "matriculas": "matricula_lote"}

# Labels of the dependency and location codes in the wide table.
DEPENDENCY_LABELS = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}
LOCATION_LABELS = {1: "Urbana", 2: "Rural"}
UNKNOWN_LABEL = "Não Informado"

# Valid census years for the quality check, both ends included.
VALID_YEARS = (2020, 2030)

# Name of the published wide-table view.
GOLD_VIEW = "gold.vw_censo_escolar_agregado"
