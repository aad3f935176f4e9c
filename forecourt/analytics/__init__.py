"""Reports on prices, stations, brands and local markets."""
