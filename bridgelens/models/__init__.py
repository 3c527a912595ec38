"""The analytics layer: staging views, intermediate models and the four marts.

Functions take the warehouse tables (`deposits` and `transactions`) or an upstream model as input.
A bridger is a wallet that sent a deposit within the analysis window.
"""
