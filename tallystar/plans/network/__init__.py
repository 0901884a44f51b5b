"""Analysis of the graph of transfers between accounts."""

from tallystar.plans.network.structure import (
    account_flow_rank,
    dense_transfer_core,
    fraud_proximity,
    fraud_rings,
    transfer_communities,
)
from tallystar.plans.network.trails import round_trip_transfers, stolen_funds_trace

__all__ = [
    "account_flow_rank",
    "dense_transfer_core",
    "fraud_proximity",
    "fraud_rings",
    "round_trip_transfers",
    "stolen_funds_trace",
    "transfer_communities",
]
