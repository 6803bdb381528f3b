"""MLlib training, model persistence, and scoring of saved trees as plain SQL expressions."""
