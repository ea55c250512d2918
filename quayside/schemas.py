"""Column lists and declared schemas of the feeds and the tables built from them.

Raw names are the feed headers in lower-case ASCII.  Typed names are the
published names of the stage, warehouse and report tables and keep the
Portuguese names the feeds' users know.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw berthing feed columns, in feed order (26).
BERTHING_RAW = [
    "id_atracacao", "cd_tup", "id_berco", "berco", "porto_atracacao",
    "apelido_instalacao_portuaria", "complexo_portuario", "tipo_autoridade_portuaria",
    "data_atracacao", "data_chegada", "data_desatracacao", "data_inicio_operacao",
    "data_termino_operacao", "ano", "mes", "tipo_operacao", "tipo_navegacao_atracacao",
    "nacionalidade_armador", "flag_mc_operacao_atracacao", "terminal", "municipio",
    "uf", "sg_uf", "regiao_geografica", "nr_capitania", "nr_imo",
]

# Raw cargo feed columns, in feed order (27).
CARGO_RAW = [
    "id_carga", "id_atracacao", "origem", "destino", "cd_mercadoria",
    "tipo_operacao_carga", "carga_geral_acondicionamento", "conteiner_estado",
    "tipo_navegacao", "flag_autorizacao", "flag_cabotagem", "flag_cabotagem_movimentacao",
    "flag_conteiner_tamanho", "flag_longo_curso", "flag_mc_operacao_carga", "flag_offshore",
    "flag_transporte_via_interior", "percurso_vias_interiores", "percurso_interiores",
    "st_natureza_carga", "st_sh2", "st_sh4", "natureza_carga", "sentido", "teu",
    "qt_carga", "vl_peso_carga_bruta",
]

# Raw berthing timestamp columns.
BERTHING_TIME_RAW = [
    "data_chegada", "data_atracacao", "data_inicio_operacao",
    "data_termino_operacao", "data_desatracacao",
]

# Typed berthing columns: (raw column, typed name, is a timestamp), in table order.
BERTHING_COLUMNS = [
    ("id_atracacao", "id_atracacao", False),
    ("cd_tup", "cod_porto_informante", False),
    ("id_berco", "id_berco", False),
    ("berco", "nome_berco", False),
    ("porto_atracacao", "nome_porto_informante", False),
    ("apelido_instalacao_portuaria", "alias_porto_informante", False),
    ("complexo_portuario", "complexo_portuario", False),
    ("tipo_autoridade_portuaria", "tipo_autoridade_portuaria", False),
    ("data_chegada", "dt_chegada", True),
    ("data_atracacao", "dt_atracacao", True),
    ("data_inicio_operacao", "dt_inicio_operacao", True),
    ("data_termino_operacao", "dt_fim_operacao", True),
    ("data_desatracacao", "dt_desatracacao", True),
    ("tipo_operacao", "tipo_operacao", False),
    ("tipo_navegacao_atracacao", "tipo_navegacao", False),
    ("nacionalidade_armador", "nacionalidade_armador", False),
    ("flag_mc_operacao_atracacao", "contabiliza_movimentacao", False),
    ("terminal", "terminal", False),
    ("municipio", "municipio", False),
    ("uf", "nome_uf", False),
    ("sg_uf", "cod_uf", False),
    ("regiao_geografica", "regiao_hidrografica", False),
    ("nr_capitania", "cod_capitania", False),
    ("nr_imo", "cod_IMO", False),
]

# The six port-call durations in minutes: (name, from milestone, to milestone).
DURATIONS = [
    ("tempo_espera_atracacao", "dt_chegada", "dt_atracacao"),
    ("tempo_espera_operacao", "dt_atracacao", "dt_inicio_operacao"),
    ("tempo_operacao", "dt_inicio_operacao", "dt_fim_operacao"),
    ("tempo_espera_desatracacao", "dt_fim_operacao", "dt_desatracacao"),
    ("tempo_atracado", "dt_atracacao", "dt_desatracacao"),
    ("tempo_estadia", "dt_chegada", "dt_desatracacao"),
]
DURATION_NAMES = [d[0] for d in DURATIONS]

# Cargo text columns copied unchanged: (raw column, typed name), in table order.
CARGO_TEXT_COLUMNS = [
    ("id_carga", "id_carga"),
    ("id_atracacao", "id_atracacao"),
    ("origem", "cod_porto_origem"),
    ("destino", "cod_porto_destino"),
    ("cd_mercadoria", "cod_mercadoria"),
    ("tipo_operacao_carga", "tipo_operacao"),
    ("carga_geral_acondicionamento", "tipo_acondicionamento"),
    ("conteiner_estado", "estado_container"),
    ("tipo_navegacao", "tipo_navegacao"),
    ("flag_autorizacao", "flag_autorizacao"),
    ("flag_cabotagem", "flag_cabotagem"),
    ("flag_cabotagem_movimentacao", "flag_cabotagem_movimentacao"),
    ("flag_conteiner_tamanho", "tamanho_container"),
    ("flag_longo_curso", "flag_longo_curso"),
    ("flag_mc_operacao_carga", "tipo_operacao_carga"),
    ("flag_offshore", "flag_offshore"),
    ("flag_transporte_via_interior", "flag_via_interior"),
    ("percurso_vias_interiores", "percurso_vias_interiores"),
    ("percurso_interiores", "percurso_interiores"),
    ("st_natureza_carga", "unica_natureza"),
    ("st_sh2", "unico_capitulo"),
    ("st_sh4", "unica_mercadoria"),
    ("natureza_carga", "natureza_carga"),
    ("sentido", "sentido_operacao"),
]

CARGO_PLACEHOLDERS = ["ano_atracacao", "mes_atracacao", "cod_porto_atracacao", "cod_uf_atracacao"]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, TS, D, I, L, DT = T.StringType(), T.TimestampType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.DateType()

ATRACACAO = _struct(
    [(name, TS if is_ts else S) for _, name, is_ts in BERTHING_COLUMNS]
    + [(n, D) for n in DURATION_NAMES]
)

CARGA = _struct(
    [(name, S) for _, name in CARGO_TEXT_COLUMNS]
    + [("qtd_TEU_movimentacao", I), ("qtd_unidades_movimentadas", I),
       ("peso_bruto", D), ("peso_liquido", D)]
    + [(n, S) for n in CARGO_PLACEHOLDERS]
)

DIM_BERCO = _struct([("id_berco", S), ("nome_berco", S)])
DIM_LOCALIZACAO = _struct([("municipio", S), ("cod_uf", S), ("nome_uf", S), ("regiao_hidrografica", S)])
DIM_PORTO = _struct([("cod_porto_informante", S), ("cod_uf", S)])
DIM_TEMPO = T.StructType([
    T.StructField("data", DT, False), T.StructField("ano", S, False), T.StructField("mes", S, False),
    T.StructField("dia", S, False), T.StructField("ano_mes", S, False), T.StructField("trimestre", S, False),
])

ATRACACOES_FATO = _struct(
    [(n, S) for n in ["id_atracacao", "cod_porto_informante", "nome_porto_informante",
                      "alias_porto_informante", "id_berco", "complexo_portuario",
                      "tipo_autoridade_portuaria"]]
    + [(n, TS) for n in ["dt_chegada", "dt_atracacao", "dt_inicio_operacao", "dt_fim_operacao",
                         "dt_desatracacao"]]
    + [(n, S) for n in ["tipo_operacao", "tipo_navegacao", "nacionalidade_armador",
                        "contabiliza_movimentacao", "terminal", "municipio", "cod_IMO"]]
    + [(n, D) for n in DURATION_NAMES]
    + [("cod_uf", S)]
)

CARGAS_FATO = _struct(
    [(f.name, f.dataType) for f in CARGA.fields[:28]]
    + [("dt_atracacao", TS), ("cod_porto_atracacao", S), ("municipio", S),
       ("ano_atracacao", I), ("mes_atracacao", I), ("cod_uf_atracacao", S)]
)

TEMPO_ESPERA = _struct([
    ("cod_uf", S), ("regiao_hidrografica", S), ("ano_atual", S), ("mes_atual", S),
    ("qtd_atracacoes", L), ("tempo_espera_atracacao", D), ("tempo_atracado", D),
    ("ano_anterior", S), ("mes_comparacao", S), ("qtd_atracacoes_periodo_anterior", L),
    ("diferenca", L), ("variacao_percentual", D),
])


# Declared schema of every table the warehouse writes, by table name.
DECLARED = {
    "atracacao": ATRACACAO,
    "carga": CARGA,
    "dim_berco": DIM_BERCO,
    "dim_localizacao": DIM_LOCALIZACAO,
    "dim_porto": DIM_PORTO,
    "dim_tempo": DIM_TEMPO,
    "atracacoes_fato": ATRACACOES_FATO,
    "cargas_fato": CARGAS_FATO,
    "tempo_espera": TEMPO_ESPERA,
}

# Headers of the publisher's own text files, by raw column name.
PUBLISHER_HEADERS = {
    "atracacao": {
        "id_atracacao": "IDAtracacao",
        "cd_tup": "CDTUP",
        "id_berco": "IDBerco",
        "berco": "Berço",
        "porto_atracacao": "Porto Atracação",
        "apelido_instalacao_portuaria": "Apelido Instalação Portuária",
        "complexo_portuario": "Complexo Portuário",
        "tipo_autoridade_portuaria": "Tipo da Autoridade Portuária",
        "data_atracacao": "Data Atracação",
        "data_chegada": "Data Chegada",
        "data_desatracacao": "Data Desatracação",
        "data_inicio_operacao": "Data Início Operação",
        "data_termino_operacao": "Data Término Operação",
        "tipo_operacao": "Tipo de Operação",
        "tipo_navegacao_atracacao": "Tipo de Navegação da Atracação",
        "nacionalidade_armador": "Nacionalidade do Armador",
        "flag_mc_operacao_atracacao": "FlagMCOperacaoAtracacao",
        "terminal": "Terminal",
        "municipio": "Município",
        "uf": "UF",
        "sg_uf": "SGUF",
        "regiao_geografica": "Região Geográfica",
        "nr_capitania": "Nº da Capitania",
        "nr_imo": "Nº do IMO",
    },
    "carga": {
        "id_carga": "IDCarga",
        "id_atracacao": "IDAtracacao",
        "origem": "Origem",
        "destino": "Destino",
        "cd_mercadoria": "CDMercadoria",
        "tipo_operacao_carga": "Tipo Operação da Carga",
        "carga_geral_acondicionamento": "Carga Geral Acondicionamento",
        "conteiner_estado": "ConteinerEstado",
        "tipo_navegacao": "Tipo Navegação",
        "flag_autorizacao": "FlagAutorizacao",
        "flag_cabotagem": "FlagCabotagem",
        "flag_cabotagem_movimentacao": "FlagCabotagemMovimentacao",
        "flag_conteiner_tamanho": "FlagConteinerTamanho",
        "flag_longo_curso": "FlagLongoCurso",
        "flag_mc_operacao_carga": "FlagMCOperacaoCarga",
        "flag_offshore": "FlagOffshore",
        "flag_transporte_via_interior": "FlagTransporteViaInterioir",
        "percurso_vias_interiores": "Percurso Transporte em vias Interiores",
        "percurso_interiores": "Percurso Transporte Interiores",
        "st_natureza_carga": "STNaturezaCarga",
        "st_sh2": "STSH2",
        "st_sh4": "STSH4",
        "natureza_carga": "Natureza da Carga",
        "sentido": "Sentido",
        "teu": "TEU",
        "qt_carga": "QTCarga",
        "vl_peso_carga_bruta": "VLPesoCargaBruta",
    },
}
