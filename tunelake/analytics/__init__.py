"""Reports on charts, audiences, user journeys, operations and the song catalogue."""
