"""String constants for ERP field values and report labels."""

# Order statuses, after trimming and upper-casing.
PICKED_SALE = "VENDA SEPD"
SALES_ORDER = "PEDIDO DE VENDA"
APPROVED_SALE = "VDA HOMOLOG"
SALE_STATUSES = (PICKED_SALE, SALES_ORDER, APPROVED_SALE)
RETURN_STATUS = "TROCA_MERC"

# Document type of cash entries whose credit amount belongs to a sale.
SALE_DOCUMENT = "VENDA"

# Keywords in the ledger's free-text reason. Matching is case-insensitive but accent-sensitive.
STOCK_COUNT = "BALAN"
TILL_SALE = "VENDA PDV"
WITHDRAWAL = "RETIRADA"
GOODS_RETURN = "DEVOLUÇÃO"
CANCELLATION = "CANC"
PRODUCT_OPENING = ("INCLUSÃO DE PRODUTO", "INCLUSAO DE PRODUTO")
VARIANT_OPENING = ("INCLUSÃO DE GRADE", "INCLUSAO DE GRADE")

# Line items of a store's stock statement and their keywords, in order of match precedence.
STATEMENT_LINES = {
    "cancellations": (CANCELLATION,),
    "returns": ("DEVOLU",),
    "sales": (TILL_SALE, WITHDRAWAL),
    "transfers": ("TRANSFER",),
    "receipts": ("ENTRADA", "INCLUS"),
}

# The two kinds of outflow.
SALE = "VENDA"
RETURN = "DEVOLUCAO"

# Placeholders for a missing seller and for products without variants.
NO_SELLER = "Sem Vendedor"
PLACEHOLDER = "_UNICO"

# Statuses parsed from a product name's suffix, and the prefix of a purchase batch.
CARRIED_STOCK = "ESTOQUE"
PURCHASED = "COMPRA"
BATCH_PREFIX = "PEDIDO "

# Row labels of the sales report's fixed sections, in report order.
WEEKDAYS = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
TOTAL_LINES = ("Total Bruto", "Descontos", "Acréscimos", "Total Líquido")
PAYMENT_LINES = ("Vendas à Vista", "Vendas a Prazo", "Crédito Cliente")
COUNTER_LINES = ("Total de Pedidos", "Total de Devoluções")

# Database charset names, in fallback order.
CHARSETS = ("UTF8", "WIN1252", "ISO8859_1", "DOS850")
