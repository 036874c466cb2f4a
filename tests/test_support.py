"""Chat turn cleaning, identifiers, conversation state, routing and trace."""

from __future__ import annotations

import datetime as dt

from revora.operators import support as U
from revora.operators.linking import catalog_link_table
from revora.plans.purchases import handover_sheets
from revora.sources.tables import SCHEMAS

T = dt.datetime(2024, 1, 1, 9)


def _turns(spark, rows):
    return spark.createDataFrame(
        [(c, t, r, x, T + dt.timedelta(minutes=m)) for c, t, r, x, m in rows], SCHEMAS["chat_turns"]
    )


def _shoppers(spark):
    # Made-up customers and fictional taxpayer-style numbers for the test.
    rows = [
        (1, "Ana", "Lima", "000.111.222-33", 5, dt.date(2023, 1, 1)),
        (2, "Bia", None, "00011122244", 7, dt.date(2023, 1, 1)),
        (3, "Caio", "Reis", "000.999.888-77", 1, dt.date(2023, 1, 1)),
        (4, "Duda", "Reis", "000 999 888 77", 1, dt.date(2023, 1, 1)),
    ]
    return spark.createDataFrame(rows, SCHEMAS["shoppers"])


def test_clean_turns_resolves_resends(spark):
    raw = _turns(spark, [
        (1, 1, "user", None, 0), (1, 1, "user", "oi", 5), (1, 1, "user", "olá", 1),
        (1, 2, "user", "b", 9), (1, 2, "user", "a", 9),
        (1, 3, "user", None, 3),
    ])
    got = {(r["turn"]): r["text"] for r in U.clean_turns(raw).collect()}
    assert got == {1: "olá", 2: "a", 3: None}


def test_identifiers_found_unknown_ambiguous(spark):
    # Made-up chat turns and taxpayer-style numbers for the test.
    turns = U.clean_turns(_turns(spark, [
        (1, 1, "user", "meu cpf é 000.111.222-33", 0),
        (1, 2, "user", "ou 00011122244 talvez", 1),
        (1, 3, "user", "cpf 000.999.888-77", 2),
        (1, 4, "user", "cpf 555.444.333-22", 3),
        (1, 5, "user", "número 1000111222334 longo", 4),
        (1, 6, "system", "000.111.222-33", 5),
    ]))
    got = {r["turn"]: (r["tax_digits"], r["customer_id"], r["status"])
           for r in U.resolve_identifiers(turns, _shoppers(spark)).collect()}
    assert got == {
        1: ("00011122233", 1, "found"), 2: ("00011122244", 2, "found"),
        3: ("00099988877", None, "ambiguous"), 4: ("55544433322", None, "unknown"),
    }


def test_state_carries_forward_by_turn_not_arrival(spark):
    raw = _turns(spark, [
        (7, 1, "system", "Seja cordial.", 0),
        (7, 2, "user", "Olá", 1),
        (7, 4, "user", "Meu notebook CFR está lento", 2),
        (7, 3, "user", "cpf 000.111.222-33", 30),       # arrives late
        (7, 5, "user", "cpf 555.444.333-22", 4),        # unknown does not clear
        (7, 6, "user", "Tem algo parecido?", 5),
    ])
    turns = U.clean_turns(raw)
    ids = U.resolve_identifiers(turns, _shoppers(spark))
    state = {r["turn"]: (r["customer_id"], r["last_product"], r["needs_identifier"])
             for r in U.conversation_state(turns, ids).collect()}
    assert state == {
        1: (None, None, False), 2: (None, None, True), 3: (1, None, False),
        4: (1, "notebook CFR", False), 5: (1, "notebook CFR", False), 6: (1, "notebook CFR", False),
    }
    catalog = spark.createDataFrame([(10, "Notebook  CFR ", "leve"), (9, "notebook cfr", None)],
                                    SCHEMAS["catalog_products"])
    calls = {(r["turn"], r["tool"]): (r["arg"], r["error"])
             for r in U.route_calls(U.conversation_state(turns, ids), ids, catalog_link_table(catalog)).collect()}
    # The lowest catalog id with the name has no description: no product to search.
    assert calls == {(3, "consultar_cliente"): ("1", None), (6, "buscar_produtos_semelhantes"): (None, "no_product")}


def test_trace_orders_steps(spark):
    calls = spark.createDataFrame(
        [(1, 2, "consultar_faq", "q?", [5], None), (1, 2, "consultar_cliente", "3", [3], None),
         (1, 3, "buscar_produtos_semelhantes", None, [], "no_product")],
        "conv_id long, turn int, tool string, arg string, result_ids array<bigint>, error string",
    )
    got = {r["turn"]: r for r in U.trace(calls).collect()}
    assert [s["tool"] for s in got[2]["steps"]] == ["consultar_cliente", "consultar_faq"]
    assert [s["step"] for s in got[2]["steps"]] == [1, 2]
    assert got[2]["call_count"] == 2 and not got[2]["failed"]
    assert got[3]["failed"] and got[3]["steps"][0]["result_count"] == 0


def test_conversation_answers(spark):
    # Made-up conversation, customer, catalog and FAQ for the test.
    raw = _turns(spark, [
        (9, 1, "user", "Olá, bom dia", 0),
        (9, 2, "user", "Meu CPF é 000.111.222-33", 1),
        (9, 3, "user", "Comprei um tablet KQ7 e a bateria é péssima", 2),
        (9, 4, "user", "Pode recomendar algo parecido?", 3),
        (9, 5, "user", "Como funciona a troca?", 4),
        (9, 6, "user", "xyzzy plugh?", 5),
        (9, 7, "user", None, 6),
    ])
    catalog = spark.createDataFrame(
        [(1, "tablet KQ7", "Tablet leve com tela grande e bateria de longa duração"),
         (2, "tablet ZZ9", "Tablet leve com tela grande e bateria forte"),
         (3, "teclado AB1", "Teclado mecânico silencioso")], SCHEMAS["catalog_products"])
    faq = spark.createDataFrame(
        [(10, "Como funciona a troca de produtos?", "Você pode trocar em até 7 dias."),
         (11, "Como rastrear meu pedido?", "Use o aplicativo.")], SCHEMAS["faq_entries"])
    from revora.plans.support import answers, assistant

    state, calls = assistant(raw, _shoppers(spark), faq, catalog)
    got = {r["turn"]: (r["answer_type"], r["answer"])
           for r in answers(state, calls, _shoppers(spark), faq, catalog).collect()}
    assert got[1][0] == "ask_identifier"
    assert got[2][0] == "customer_identified" and "Ana" in got[2][1]
    assert got[3][0] == "complaint_acknowledged" and "tablet KQ7" in got[3][1] and "battery" in got[3][1]
    assert got[4][0] == "similar_products" and "tablet ZZ9" in got[4][1]
    assert got[5][0] == "faq" and got[5][1] == "Você pode trocar em até 7 dias."
    # Nothing in the FAQ matches, and a turn without text still gets its row.
    assert got[6][0] == "unknown" and got[7][0] == "unknown"
    # Made-up orders for the test; the latest one counts, whatever its status.
    orders = spark.createDataFrame(
        [(70, 1, 1, T, 1, 9.0, "delivered"), (71, 1, 3, T + dt.timedelta(days=2), 1, 9.0, None),
         (72, 1, 3, T + dt.timedelta(days=1), 1, 9.0, "shipped"), (73, 2, 3, T + dt.timedelta(days=9), 1, 9.0, "shipped")],
        SCHEMAS["purchases"])
    sheet, = handover_sheets(state, answers(state, calls, _shoppers(spark), faq, catalog), _shoppers(spark), orders).collect()
    assert sheet.asDict() == {
        "conv_id": 9, "customer_id": 1, "first_name": "Ana", "last_order_id": 71, "last_order_status": None,
        "last_product": "tablet KQ7", "suggested_ids": [2], "faq_ids": [10], "open_turns": [6, 7],
    }
