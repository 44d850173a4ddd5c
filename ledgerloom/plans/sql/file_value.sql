CASE WHEN NOT corrupt THEN nullif(fields[list_position(header, $1)], '') END
