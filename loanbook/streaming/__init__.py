"""Stream load of instalment payments and the payment table kept current from it."""
