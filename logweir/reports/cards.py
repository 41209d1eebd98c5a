"""Detect groups of smart cards used from the same IP addresses, a sign of subscription sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweir.functions.text import is_present
from logweir.operators.components import connected_components
from logweir.operators.frames import extend, join_summary, summarise
from logweir.session import checkpointed


def find_sharing_groups(requests: DataFrame, max_cards_per_ip: int = 3) -> DataFrame:
    """Return each card's group, identified by its lowest card ID, with card and IP address counts.

    An IP with more than ``max_cards_per_ip`` cards is treated as a gateway: it links no cards and
    is not counted. Every other IP links its cards to the lowest card ID among them.
    """
    card_requests = requests.filter(
        f"layout = 'cloudfront_legacy' AND {is_present('custom_field_unprocessed')}"
        f" AND {is_present('client_ip')}"
    )
    card_ips = card_requests.selectExpr(
        "custom_field_unprocessed AS card", "client_ip"
    ).distinct()
    min_card_per_ip = summarise(
        card_ips,
        ["client_ip"],
        anchor=f"if(count(*) <= {max_cards_per_ip}, min(card), NULL)",
    )
    card_ips = checkpointed(join_summary(card_ips, min_card_per_ip, ["client_ip"]))

    components = connected_components(card_ips.select("card", "anchor")).toDF(
        "card", "root"
    )
    # Attribute each IP to its lowest card ID so that it is counted exactly once in its group.
    ip_counts = summarise(card_ips, ["card"], addresses="count_if(anchor = card)")
    members = checkpointed(
        extend(ip_counts.join(components, "card", "left"), group_card="nvl(root, card)")
    )
    size_aggs = {"group_cards": "count(*)", "group_addresses": "sum(addresses)"}
    group_sizes = summarise(members, ["group_card"], **size_aggs)
    return join_summary(members, group_sizes, ["group_card"]).select(
        "card", "group_card", *size_aggs
    )
