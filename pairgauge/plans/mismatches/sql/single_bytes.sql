-- Stand-ins of one byte each. Texts are translated to them where edits must count code points.
SELECT array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS stand_ins
