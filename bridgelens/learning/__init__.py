"""Models of wallet behaviour: prediction, clustering, recommendation and scoring."""
