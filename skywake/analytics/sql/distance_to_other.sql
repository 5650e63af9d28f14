-- An expression: nautical miles from (lat, lon) to (other_lat, other_lon).
2 * 3440 * asin(sqrt(least(1,
    sin(radians(lat - other_lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(other_lat)) * sin(radians(lon - other_lon) / 2) ** 2
)))
