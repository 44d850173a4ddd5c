array_to_string([{{stripped_text node}}
                 FOR node IN [{{decoded_text raw}}
                              FOR raw IN string_split_regex($1, '<[^>]*>')]], '')
