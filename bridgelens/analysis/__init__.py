"""Reports built on the warehouse tables and `models.users.build_bridgers`.

Unless a report says otherwise, a wallet is active when it sends a transaction, failed or not.
"""
