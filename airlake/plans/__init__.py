"""The jobs: landing, flights, registry, costs, weather, orders and alerts."""
