SELECT city, country, is_ambiguous FROM city_map
