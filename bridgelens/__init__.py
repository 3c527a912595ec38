"""On-chain user analytics on Spark: do wallets that bridge ETH to a second chain stay active?"""

from bridgelens.session import build_session
from bridgelens.settings import Settings
from bridgelens.sources.dataset import Dataset

__all__ = ["Dataset", "Settings", "build_session"]
