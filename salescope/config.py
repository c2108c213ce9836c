"""Business constants: movement codes, CRM statuses, groups and cleaning rules.

Values that must equal the source system's codes are stated here in plain text,
once, so every operator and test refers to the same spelling.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

# Ledger movement codes: a sale, a sale return and a budget target.
SALE = "V-Venda"
SALE_RETURN = "D-Devolução de venda"
SALE_TYPES = (SALE, SALE_RETURN)
BUDGET = "Meta"

# CRM status text, its priority for de-duplication and its stage.
STATUSES = (
    ("Cancelado", 0, "canceled"),
    ("Reprovado", 1, "rejected"),
    ("Início de Projeto", 2, "open"),
    ("Teste não iniciado", 3, "open"),
    ("Teste em laboratório/formulação", 4, "open"),
    ("Teste de estabilidade", 5, "open"),
    ("Teste piloto", 6, "open"),
    ("Teste no consumidor", 7, "open"),
    ("Negociação", 8, "open"),
    ("Aprovado", 9, "open"),
    ("Faturado", 10, "won"),
)
CANCELED = "Cancelado"
REJECTED = "Reprovado"
WON = "Faturado"
OPEN_STATUSES = tuple(s for s, _, stage in STATUSES if stage == "open")

# English status labels, applied as ordered substring replacements.
STATUS_LABELS = (
    ("Aprovado", "Approved"),
    ("Início de Projeto", "First Steps"),
    ("Teste não iniciado", "First Steps"),
    ("Teste de estabilidade", "Stability"),
    ("Teste em laboratório/formulação", "Formulations Test"),
    ("Teste no consumidor", "Final Tests"),
    ("Teste piloto", "Final Tests"),
    ("Negociação", "Negociation"),
    ("Faturado", "Converted"),
    ("Cancelado", "Canceled"),
    ("Reprovado", "Reproved"),
)
# The six labels of open stages, in report order.
OPEN_LABELS = ("Approved", "First Steps", "Stability", "Formulations Test", "Final Tests", "Negociation")
LOST_LABELS = ("Canceled", "Reproved")

# Contact types folded into calls and visits, applied in order.
VISIT_TYPE_FOLDS = (
    ("ANÁLISE DE CLIENTE", "CALL"),
    ("FEIRA", "VISITA"),
    ("WORKSHOP", "VISITA"),
)
CALL = "CALL"
VISIT = "VISITA"

# Yes/no flags of the CRM export.
YES = "Sim"
NO = "Não"

# Business-unit groups used by management reports.
BU_GROUPS = (
    ("BH/FF", ("BEAUTY & HYGIENE", "FOOD & FEED")),
    ("IND/CC", ("INDUSTRIAL", "CROP CARE")),
)

# Application groups: an application belongs when it contains either text.
APPLICATION_GROUPS = {
    1: ("HOUSEHOLD", "I&I"),
    2: ("HAIR CARE", "SKIN CARE"),
}

# Sample statuses of the CRM.
SAMPLE_AWAITING_STOCK = "02 - Aguardando estoque"
SAMPLE_SENT = ("05 - Amostra Enviada", "06 - Amostra c/ código de rastreio")

# Right-closed age buckets in days; the last bucket is open-ended.
WAIT_BUCKET_EDGES = (0, 30, 60, 90, 120)
SENT_BUCKET_EDGES = (0, 60, 120, 180, 240, 360)

# Watch-list defaults.
WATCHED_PRODUCT_GROUPS = ("VELTRIX 220",)
SINGLE_PRODUCT_GROUP = "VELTRIX 220"
ACTIVE_PRINCIPAL_PREFIX = "LUMARA"

# Report defaults: the latest complete month of the exports and the sample clock.
DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2025, 9, 1)
HISTORY_START = date(2019, 1, 1)
DEFAULT_AS_OF = datetime(2025, 10, 1)
DEFAULT_N = 10
GROWTH_N = 20


@dataclass(frozen=True)
class CleaningRules:
    """Exclusions applied to CRM lines before de-duplication.

    ``discontinued_pattern`` matches legacy product lines such as ``07 - NAME``;
    ``discontinued_groups`` lists further product groups to drop by exact text.
    """

    discontinued_pattern: str = r"^[0-9]{2}[A-Z]? - "
    discontinued_groups: tuple[str, ...] = ()
    excluded_customers: tuple[str, ...] = ("Centro de Aplicações",)
    excluded_salespeople: tuple[str, ...] = ("ANALISTA.TECNICO",)
    unnamed_project: str = "SEM NOME"


DEFAULT_RULES = CleaningRules()
