import sys

from pairgauge.cli import main

sys.exit(main())
