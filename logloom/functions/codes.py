"""Names of the game log's event codes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# event code -> name, as the game servers define them; codes 1-4 drive the KPIs
EVENT_NAMES = {
    "0": "admin_login",
    "1": "register",
    "2": "login",
    "3": "logout",
    "4": "level_up",
    "5": "reserved",
    "6": "recycle_equipment",
    "7": "exchange_gold",
    "8": "player_fight",
    "9": "growth_quest",
    "10": "claim_reward",
    "11": "divine_protection",
    "12": "purchase",
}

REGISTER = "1"
LOGIN = "2"
LOGOUT = "3"
LEVEL_UP = "4"
ITEM_USE = "11"
PURCHASE = "12"


def event_name(code: Column) -> Column:
    """Name of an exact code string; other codes (``01``, `` 1``) give null."""
    pairs = []
    for key, value in EVENT_NAMES.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), code)
