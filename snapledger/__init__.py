"""Track changes to voter roll records across snapshots with Apache Spark."""

from snapledger.sources.ledger import Ledger
from snapledger.spec import VOTER_ROLL, RecordSpec

__all__ = ["VOTER_ROLL", "Ledger", "RecordSpec"]
