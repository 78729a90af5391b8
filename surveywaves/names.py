"""Column names shared across layers and operators."""

WAVE = "ano_pesquisa"
QUESTION = "pergunta"
ANSWER = "resposta"

HEADER = "coluna_original"
BRONZE_COLUMN = "coluna_bronze"
CODE = "codigo"
TEXT = "texto"
KEY = "pergunta_normalizada"

RESPONSE_ID = "response_id"
INVITE_ID = "invite_id"
SUBMITTED_AT = "submitted_at"
RECEIVED_AT = "received_at"
CELLS = "cells"

DELIVERY_COLUMNS = (RESPONSE_ID, INVITE_ID, SUBMITTED_AT, RECEIVED_AT)
